"""Reference SQL (DuckDB dialect) for the session usage and plan reports.

Each constant is a complete query over the input tables registered as views
under their own names; the test suite compares them with ``usage.py``.
"""

from .portal_sql import PORTAL_CTES, USER_TYPE

USAGE_CTES = f"""
u AS (
  SELECT CAST(time_stamp AS DATE) AS odate, start_time, stop_time, node_id, bms_node_id, customer_type,
         trim(user_name) AS user_name, trim(nas_ip) AS nas_ip, trim(nas_identifier) AS nas_identifier,
         coalesce(wlan_time, 0) AS wlan_time, coalesce(input_octets, 0) AS input_octets,
         coalesce(output_octets, 0) AS output_octets, trim(user_domain) AS user_domain, authen_type, time_stamp,
         trim(mac_addr) AS mac_addr
  FROM usage_records
  WHERE nas_ip IS NOT NULL AND node_id IS NOT NULL AND bms_node_id IS NOT NULL AND time_stamp IS NOT NULL
),
uk AS (
  SELECT odate, CAST(date_trunc('month', odate) AS DATE) AS month, node_id, bms_node_id, nas_ip AS acip,
         {USER_TYPE.format(c='user_name')} AS user_type,
         CAST(CASE WHEN contains(upper(user_domain), 'WEB') THEN 1 WHEN contains(upper(user_domain), 'CLT') THEN 3
              WHEN authen_type = 2 THEN 2 WHEN authen_type = 5 THEN 5 ELSE 1 END AS INTEGER) AS login_type,
         user_name, wlan_time, input_octets + output_octets AS octets
  FROM u
)
"""

_SETS = {1: [], 2: ["node_id"], 3: ["bms_node_id"], 4: ["node_id", "acip"], 5: ["user_type"],
         6: ["node_id", "user_type"], 7: ["login_type"], 8: ["node_id", "login_type"], 9: ["node_id", "bms_node_id"]}
_KEYS = ["node_id", "bms_node_id", "acip", "user_type", "login_type"]
_NULL_TYPES = {"node_id": "INTEGER", "bms_node_id": "INTEGER", "acip": "VARCHAR", "user_type": "INTEGER",
               "login_type": "INTEGER"}


def _active_users(period: str) -> str:
    parts = []
    for stat, keys in _SETS.items():
        cols = ", ".join(k if k in keys else f"CAST(NULL AS {_NULL_TYPES[k]}) AS {k}" for k in _KEYS)
        group = ", ".join([period] + keys)
        parts.append(f"SELECT {period} AS odate, {stat} AS stat_type, {cols}, "
                     f"CAST(count(DISTINCT user_name) AS BIGINT) AS active_user, CAST(NULL AS BIGINT) AS wlan_time, "
                     f"CAST(NULL AS BIGINT) AS in_out_octets, CAST(NULL AS BIGINT) AS use_num FROM uk GROUP BY {group}")
    parts.append(f"SELECT {period} AS odate, 99 AS stat_type, {', '.join(_KEYS)}, CAST(NULL AS BIGINT) AS active_user, "
                 f"CAST(sum(wlan_time) AS BIGINT), CAST(sum(octets) AS BIGINT), CAST(count(user_name) AS BIGINT) "
                 f"FROM uk GROUP BY {period}, {', '.join(_KEYS)}")
    return "\nUNION ALL ".join(parts)


ACTIVE_CTE = f"active AS ({_active_users('odate')})"

LOAD_USAGE_DAY = f"""WITH {USAGE_CTES}
SELECT odate, start_time, stop_time, node_id, bms_node_id, customer_type, user_name, nas_ip, nas_identifier,
       wlan_time, input_octets, output_octets, user_domain, authen_type, time_stamp, mac_addr FROM u"""

ACTIVE_USERS_DAY = f"""WITH {USAGE_CTES}
SELECT odate, CAST(stat_type AS INTEGER) AS stat_type, * EXCLUDE (odate, stat_type) FROM ({_active_users('odate')})"""

ACTIVE_USERS_MONTH = f"""WITH {USAGE_CTES}
SELECT odate, CAST(stat_type AS INTEGER) AS stat_type, * EXCLUDE (odate, stat_type) FROM ({_active_users('month')})"""

NEW_ACTIVE_USERS_MONTH = f"""WITH {USAGE_CTES},
pairs AS (SELECT DISTINCT month, node_id, user_name FROM uk WHERE user_name IS NOT NULL)
SELECT p.month AS odate, p.node_id AS prov_id, {USER_TYPE.format(c='p.user_name')} AS user_type,
       CAST(count(*) AS BIGINT) AS active_user
FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM pairs q WHERE q.node_id = p.node_id AND q.user_name = p.user_name
                  AND q.month = CAST(p.month - INTERVAL 1 MONTH AS DATE))
GROUP BY ALL"""


def _hotspot_usage(period: str) -> str:
    return f"""WITH {USAGE_CTES},
g AS (
  SELECT {period} AS month, node_id, nas_ip, nas_identifier, user_name,
         {USER_TYPE.format(c='user_name')} AS ut
  FROM u
),
t AS (
  SELECT month, node_id,
    count(DISTINCT nas_ip) FILTER (WHERE ut = 1) AS pub_ac_num, count(DISTINCT nas_identifier) FILTER (WHERE ut = 1) AS pub_hotspot_num,
    count(DISTINCT nas_ip) FILTER (WHERE ut = 2) AS edu_ac_num, count(DISTINCT nas_identifier) FILTER (WHERE ut = 2) AS edu_hotspot_num
  FROM g GROUP BY ALL
),
h AS (SELECT month, node_id, nas_identifier, count(DISTINCT user_name) AS users FROM g GROUP BY ALL),
b AS (
  SELECT month, node_id,
    count(*) FILTER (WHERE users <= 10) AS l10, count(*) FILTER (WHERE users > 10 AND users <= 100) AS l100,
    count(*) FILTER (WHERE users > 100 AND users <= 500) AS l500,
    count(*) FILTER (WHERE users > 500 AND users <= 1000) AS l1000, count(*) FILTER (WHERE users > 1000) AS g1000
  FROM h GROUP BY ALL
),
grid AS (SELECT m.month, p.prov_id FROM (SELECT DISTINCT month FROM g) m, provinces p)
SELECT grid.month AS odate, grid.prov_id,
  CAST(coalesce(t.pub_ac_num, 0) AS BIGINT) AS pub_ac_num, CAST(coalesce(t.pub_hotspot_num, 0) AS BIGINT) AS pub_hotspot_num,
  CAST(coalesce(t.edu_ac_num, 0) AS BIGINT) AS edu_ac_num, CAST(coalesce(t.edu_hotspot_num, 0) AS BIGINT) AS edu_hotspot_num,
  CAST(coalesce(b.l10, 0) AS BIGINT) AS hotspot_l10_num, CAST(coalesce(b.l100, 0) AS BIGINT) AS hotspot_l100_num,
  CAST(coalesce(b.l500, 0) AS BIGINT) AS hotspot_l500_num, CAST(coalesce(b.l1000, 0) AS BIGINT) AS hotspot_l1000_num,
  CAST(coalesce(b.g1000, 0) AS BIGINT) AS hotspot_g1000_num
FROM grid LEFT JOIN t ON t.month = grid.month AND t.node_id = grid.prov_id
LEFT JOIN b ON b.month = grid.month AND b.node_id = grid.prov_id"""


HOTSPOT_USAGE_MONTH = _hotspot_usage("CAST(date_trunc('month', odate) AS DATE)")
HOTSPOT_USAGE_DAY = _hotspot_usage("odate")


def _roaming_flows(period: str) -> str:
    return f"""WITH {USAGE_CTES}, active AS ({_active_users(period)})
SELECT a.odate, a.bms_node_id AS home_prov, a.node_id AS visit_prov, a.active_user,
       CAST(v.wlan_time AS BIGINT) AS wlan_time, CAST(v.in_out_octets AS BIGINT) AS in_out_octets,
       CAST(v.use_num AS BIGINT) AS use_num
FROM active a
LEFT JOIN (SELECT odate, node_id, bms_node_id, sum(wlan_time) AS wlan_time, sum(in_out_octets) AS in_out_octets,
                  sum(use_num) AS use_num
           FROM active WHERE stat_type = 99 GROUP BY ALL) v
  ON v.odate = a.odate AND v.node_id = a.node_id AND v.bms_node_id = a.bms_node_id
WHERE a.stat_type = 9 AND a.node_id IS NOT NULL AND a.bms_node_id IS NOT NULL AND a.node_id <> a.bms_node_id"""


ROAMING_FLOWS = _roaming_flows("odate")
ROAMING_FLOWS_MONTH = _roaming_flows("month")

USAGE_SUMMARY = f"""WITH {USAGE_CTES}, {ACTIVE_CTE},
s AS (
  SELECT a.odate, a.node_id, a.active_user, v.wlan_time, v.in_out_octets, v.use_num
  FROM active a LEFT JOIN (SELECT odate, node_id, sum(wlan_time) AS wlan_time, sum(in_out_octets) AS in_out_octets,
                                  sum(use_num) AS use_num FROM active WHERE stat_type = 99 GROUP BY ALL) v
    ON v.odate = a.odate AND v.node_id = a.node_id
  WHERE a.stat_type = 2
  UNION ALL
  SELECT a.odate, NULL, a.active_user, v.wlan_time, v.in_out_octets, v.use_num
  FROM active a LEFT JOIN (SELECT odate, sum(wlan_time) AS wlan_time, sum(in_out_octets) AS in_out_octets,
                                  sum(use_num) AS use_num FROM active WHERE stat_type = 99 GROUP BY ALL) v
    ON v.odate = a.odate
  WHERE a.stat_type = 1
)
SELECT odate, CAST(node_id AS INTEGER) AS node_id, active_user, CAST(wlan_time AS BIGINT) AS wlan_time,
       CAST(in_out_octets AS BIGINT) AS in_out_octets, CAST(use_num AS BIGINT) AS use_num,
       CASE WHEN active_user <> 0 THEN wlan_time / active_user END AS time_per_user,
       CASE WHEN active_user <> 0 THEN in_out_octets / active_user END AS octets_per_user,
       CASE WHEN active_user <> 0 THEN use_num / active_user END AS sessions_per_user
FROM s"""

USAGE_BANDS = f"""WITH {USAGE_CTES},
pu AS (
  SELECT month, user_name, sum(wlan_time) AS wlan_time, sum(octets) AS octets, count(DISTINCT odate) AS active_days
  FROM uk WHERE user_name IS NOT NULL GROUP BY ALL
),
bands(measure, band_low, band_high) AS (VALUES
  ('wlan_time', 0, 3600), ('wlan_time', 3600, 36000), ('wlan_time', 36000, 360000), ('wlan_time', 360000, NULL),
  ('octets', 0, 100000000), ('octets', 100000000, 1000000000), ('octets', 1000000000, 10000000000),
  ('octets', 10000000000, NULL),
  ('active_days', 1, 5), ('active_days', 5, 10), ('active_days', 10, 20), ('active_days', 20, NULL)),
vals AS (
  SELECT month, 'wlan_time' AS measure, wlan_time AS v FROM pu UNION ALL
  SELECT month, 'octets', octets FROM pu UNION ALL
  SELECT month, 'active_days', active_days FROM pu
)
SELECT m.month AS odate, b.measure, CAST(b.band_low AS BIGINT) AS band_low, CAST(b.band_high AS BIGINT) AS band_high,
  CAST((SELECT count(*) FROM vals x WHERE x.month = m.month AND x.measure = b.measure AND x.v >= b.band_low
        AND (b.band_high IS NULL OR x.v < b.band_high)) AS BIGINT) AS users
FROM (SELECT DISTINCT month FROM uk) m, bands b"""

_TERMINAL_BASE = f"""WITH {PORTAL_CTES}, {USAGE_CTES},
succ AS (
  SELECT __PERIOD__ AS p, date_time,
         CASE WHEN strpos(user_name, '@') > 1 THEN split_part(user_name, '@', 1) ELSE user_name END AS user_name,
         user_agent
  FROM attempts WHERE detail_info = '认证成功'
),
s AS (
  SELECT __SPERIOD__ AS p, user_name, user_domain, node_id, wlan_time, input_octets + output_octets AS octets,
         row_number() OVER (PARTITION BY __SPERIOD__, user_name ORDER BY start_time NULLS LAST, user_domain NULLS LAST,
                            node_id NULLS LAST, wlan_time NULLS LAST, input_octets + output_octets NULLS LAST) AS n
  FROM u WHERE user_name IS NOT NULL
),
l AS (
  SELECT p, user_name, user_agent,
         row_number() OVER (PARTITION BY p, user_name ORDER BY date_time NULLS LAST, user_agent NULLS LAST) AS n
  FROM succ WHERE user_name IS NOT NULL
),
pairs AS (
  SELECT s.p, s.user_name, s.user_domain, s.node_id, s.wlan_time, s.octets, l.user_agent,
    CAST(CASE WHEN contains(s.user_domain, 'mobile') AND upper(l.user_agent) <> 'UA0047' THEN 1
         WHEN contains(s.user_domain, 'pc') THEN 2 WHEN upper(l.user_agent) = 'UA0047' THEN 3
         WHEN l.user_agent IS NULL OR l.user_agent = '' THEN 4 ELSE 0 END AS INTEGER) AS ua_type
  FROM s JOIN l ON s.p = l.p AND s.user_name = l.user_name AND s.n = l.n
),
term1 AS (SELECT p, ua_type, count(*) AS a FROM (SELECT DISTINCT p, ua_type, user_name, user_agent, user_domain FROM pairs)
       GROUP BY ALL),
term2 AS (SELECT p, node_id, ua_type, count(*) AS a
       FROM (SELECT DISTINCT p, node_id, ua_type, user_name, user_agent, user_domain FROM pairs) GROUP BY ALL)
"""

TERMINAL_USAGE_DAY = _TERMINAL_BASE.replace("__PERIOD__", "odate").replace("__SPERIOD__", "odate") + f"""
SELECT p AS odate, 1 AS stat_type, CAST(NULL AS INTEGER) AS prov_id, CAST(NULL AS INTEGER) AS user_type, ua_type,
       CAST(a AS BIGINT) AS active_user, CAST(NULL AS BIGINT) AS wlan_time, CAST(NULL AS BIGINT) AS in_out_octets,
       CAST(NULL AS BIGINT) AS use_num FROM term1
UNION ALL
SELECT p, 2, node_id, NULL, ua_type, a, NULL, NULL, NULL FROM term2
UNION ALL
SELECT p, 99, node_id, {USER_TYPE.format(c='user_name')}, ua_type, NULL, CAST(sum(wlan_time) AS BIGINT),
       CAST(sum(octets) AS BIGINT), count(*)
FROM pairs GROUP BY p, node_id, {USER_TYPE.format(c='user_name')}, ua_type"""

TERMINAL_USAGE_MONTH = _TERMINAL_BASE.replace("__PERIOD__", "CAST(date_trunc('month', odate) AS DATE)").replace(
    "__SPERIOD__", "CAST(date_trunc('month', odate) AS DATE)") + """
SELECT p AS odate, 1 AS stat_type, CAST(NULL AS INTEGER) AS prov_id, ua_type, CAST(a AS BIGINT) AS active_user FROM term1
UNION ALL
SELECT p, 2, node_id, ua_type, a FROM term2"""

SUBSCRIPTIONS_BY_PLAN_DAY = """WITH
days AS (SELECT DISTINCT CAST(date_time AS DATE) AS d FROM portal_log WHERE date_time IS NOT NULL),
dc AS (SELECT d, CAST(date_trunc('month', d) + INTERVAL 1 MONTH AS TIMESTAMP) AS c FROM days),
time_rows AS (
  SELECT dc.d, s.bms_node_id AS prov,
    CASE WHEN s.bms_subscription_status = 0 THEN CASE
      WHEN s.bms_product_id = 22 THEN 1 WHEN s.bms_product_id = 81 THEN 2 WHEN s.bms_product_id = 82 THEN 3
      WHEN s.bms_product_id = 83 THEN 4 WHEN s.bms_product_id IN (16, 19) THEN 5 WHEN s.bms_product_id IN (17, 20) THEN 6
      WHEN s.bms_product_id IN (18, 21) THEN 7 WHEN s.bms_product_id = 84 THEN 8 WHEN s.bms_product_id IN (33, 40) THEN 12
      WHEN s.bms_product_id IN (34, 41) THEN 13 WHEN s.bms_product_id IN (35, 42) THEN 14 ELSE 0 END ELSE 0 END AS plan,
    s.bms_user_name AS name, CAST(s.bms_create_time AS DATE) = dc.d AS is_new
  FROM dc JOIN subscriptions s ON s.bms_create_time < dc.c AND s.bms_node_id <> 0
),
data_rows AS (
  SELECT dc.d, s.bms_node_id AS prov,
    CASE p.package_name WHEN '10元自动认证套餐' THEN 9 WHEN '20元自动认证套餐' THEN 10 WHEN '包月1G' THEN 10
                        WHEN '50元自动认证套餐' THEN 11 ELSE 0 END AS plan,
    s.bms_user_name AS name, CAST(s.bms_create_time AS DATE) = dc.d AS is_new
  FROM dc JOIN subscriptions s ON s.bms_product_id <> 32
  JOIN wlan_packages p ON p.bms_user_name = s.bms_user_name AND p.package_code IN ('00011', '00012', '00013')
   AND p.time_stamp < dc.c
),
br AS (
  SELECT d, prov, plan, count(name) AS user_num, count(*) FILTER (WHERE is_new) AS new_user_num FROM time_rows GROUP BY ALL
  UNION ALL
  SELECT d, prov, plan, count(name), count(*) FILTER (WHERE is_new) FROM data_rows GROUP BY ALL
)
SELECT days.d AS odate, pr.prov_id AS bms_node_id, CAST(br.plan AS INTEGER) AS user_suite_type,
       CAST(coalesce(br.user_num, 0) AS BIGINT) AS user_num, CAST(coalesce(br.new_user_num, 0) AS BIGINT) AS new_user_num
FROM days CROSS JOIN provinces pr LEFT JOIN br ON br.d = days.d AND br.prov = pr.prov_id"""


PLAN_USAGE_MONTH = f"""WITH {USAGE_CTES},
months AS (SELECT DISTINCT month, CAST(month + INTERVAL 1 MONTH AS TIMESTAMP) AS c FROM uk),
holders AS (
  SELECT DISTINCT month, trim(name) AS name, bms_node_id, user_suite_type FROM (
    SELECT m.month, s.bms_user_name AS name, s.bms_node_id,
      CASE WHEN s.bms_subscription_status = 0 THEN CASE
        WHEN s.bms_product_id = 22 THEN 1 WHEN s.bms_product_id = 81 THEN 2 WHEN s.bms_product_id = 82 THEN 3
        WHEN s.bms_product_id = 83 THEN 4 WHEN s.bms_product_id IN (16, 19) THEN 5 WHEN s.bms_product_id IN (17, 20) THEN 6
        WHEN s.bms_product_id IN (18, 21) THEN 7 WHEN s.bms_product_id = 84 THEN 8 WHEN s.bms_product_id IN (33, 40) THEN 12
        WHEN s.bms_product_id IN (34, 41) THEN 13 WHEN s.bms_product_id IN (35, 42) THEN 14 ELSE 0 END ELSE 0 END AS user_suite_type
    FROM months m JOIN subscriptions s ON s.bms_create_time < m.c
    UNION ALL
    SELECT m.month, s.bms_user_name, s.bms_node_id,
      CASE p.package_name WHEN '10元自动认证套餐' THEN 9 WHEN '20元自动认证套餐' THEN 10 WHEN '包月1G' THEN 10
                          WHEN '50元自动认证套餐' THEN 11 ELSE 0 END
    FROM months m JOIN wlan_packages p ON p.time_stamp < m.c AND p.package_code IN ('00011', '00012', '00013')
    JOIN subscriptions s ON s.bms_user_name = p.bms_user_name AND s.bms_product_id <> 32
  ) WHERE trim(name) <> '' AND bms_node_id <> 0
),
online AS (SELECT month, user_name AS name, sum(wlan_time) AS t, sum(octets) AS o FROM uk GROUP BY ALL)
SELECT h.month, h.bms_node_id, CAST(h.user_suite_type AS INTEGER) AS user_suite_type, count(*) AS subscribers,
       count(o.name) AS active_users, CAST(coalesce(sum(o.t), 0) AS BIGINT) AS wlan_time,
       CAST(coalesce(sum(o.o), 0) AS BIGINT) AS in_out_octets
FROM holders h LEFT JOIN online o ON o.month = h.month AND o.name = h.name GROUP BY ALL"""

# A session that is online at a moment began by then and has not ended; a peak is reached when one starts or at midnight.
PEAK_SESSIONS_DAY = f"""WITH {USAGE_CTES},
s AS (SELECT node_id, nas_ip, start_time, stop_time FROM (SELECT DISTINCT * FROM u) WHERE stop_time > start_time),
places AS (SELECT *, nas_ip AS place FROM s UNION ALL SELECT *, NULL FROM s),
days AS (SELECT DISTINCT CAST(start_time AS DATE) AS odate, node_id, place FROM places),
moments AS (
  SELECT DISTINCT CAST(start_time AS DATE) AS odate, node_id, place, start_time AS moment FROM places
  UNION SELECT odate, node_id, place, CAST(odate AS TIMESTAMP) FROM days
),
online AS (
  SELECT m.odate, m.node_id, m.place, m.moment, count(p.start_time) AS n
  FROM moments m LEFT JOIN places p ON p.node_id = m.node_id AND p.place IS NOT DISTINCT FROM m.place
   AND p.start_time <= m.moment AND p.stop_time > m.moment GROUP BY ALL
)
SELECT odate, node_id, place AS nas_ip, n AS peak_sessions, moment AS peak_at FROM online
QUALIFY row_number() OVER (PARTITION BY odate, node_id, place ORDER BY n DESC, moment) = 1"""
