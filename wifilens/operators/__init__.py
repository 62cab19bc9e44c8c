"""DataFrame operators: dimension joins, attack tiers, diagnosis, funnels, traffic and usage."""
