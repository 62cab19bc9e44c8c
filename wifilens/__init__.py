"""wifilens: Spark jobs for public Wi-Fi access analytics.

The package turns captive-portal, web access, RADIUS, provisioning, session and
subscription logs into typed day-partitioned tables, separates automated login
attacks from real users, and builds daily and monthly reports on authentication
funnels, failure causes, visitor conversion, active users, terminals, hotspots
and plans.  Every job is a DataFrame transformation planned by Catalyst.
"""

__all__ = ["session"]
