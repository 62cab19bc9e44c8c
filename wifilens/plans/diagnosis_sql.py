"""Reference SQL (DuckDB dialect) for the RADIUS loader and the diagnosis reports.

Each constant is a complete query over the input tables registered as views
under their own names; the test suite compares them with ``diagnosis.py``.
"""

from .portal_sql import IPV4_RE, NORMAL_OUTCOMES_DAY, OUTCOME_SQL, PORTAL_CTES

# Split raw feed lines: escape tagging with private-use characters, split on
# the delimiter, then restore escaped text and apply the null marker.
RADIUS_CTES = f"""
radius_split AS (
  SELECT src_file, line_no, list_transform(
      string_split(replace(regexp_replace(line, '\\\\([\\s\\S])', chr(57344) || '\\1', 'g'),
                           chr(57344) || '[', chr(57345)), '['),
      lambda x: CASE WHEN x = ' ' THEN NULL ELSE replace(replace(x, chr(57345), '['), chr(57344), '') END) AS f
  FROM raw_lines WHERE feed = 'radius' AND NOT contains(line, chr(65533))
),
radius_fields AS (SELECT f[1] AS f1, f[2] AS f2, f[3] AS f3 FROM radius_split WHERE len(f) = 3),
radius_parsed AS (
  SELECT try_strptime(substring(f1, 1, 19), '%Y/%m/%d %H:%M:%S') AS date_time,
         trim(replace(trim((string_split(f1, '#'))[3], '-'), 'Access-Request:', '')) AS user_name,
         trim((string_split(f2, ','))[1]) AS nas_raw,
         trim((string_split(f2, ','))[4]) AS mac,
         CASE WHEN strpos(f3, '<') > 0 THEN substring(f3, 1, strpos(f3, '<') - 1) ELSE f3 END AS a_part,
         CASE WHEN strpos(f3, '<') > 0 THEN substring(f3, strpos(f3, '<') + 1) END AS b_part
  FROM radius_fields WHERE contains(f1, 'Access-Request:')
),
radius AS (
  SELECT CAST(date_time AS DATE) AS odate, date_time, user_name,
         CASE WHEN regexp_full_match(nas_raw, '{IPV4_RE}') THEN nas_raw END AS nas_ip, mac,
         split_part((string_split(b_part, ';'))[2], '>', 1) AS result,
         (string_split(b_part, ';'))[1] AS result_type,
         (string_split(a_part, ','))[4] AS authen_type
  FROM radius_parsed
  WHERE date_time IS NOT NULL AND (string_split(b_part, ';'))[1] IS NOT NULL
    AND length((string_split(b_part, ';'))[1]) <= 50
    AND (string_split(a_part, ','))[4] IS NOT NULL AND length((string_split(a_part, ','))[4]) <= 20
),
usage AS (
  SELECT CAST(time_stamp AS DATE) AS odate, trim(user_name) AS user_name
  FROM usage_records
  WHERE nas_ip IS NOT NULL AND node_id IS NOT NULL AND bms_node_id IS NOT NULL AND time_stamp IS NOT NULL
),
joined_normal AS (SELECT n.*, l.prov_id FROM normal n JOIN live_ac l ON n.ac_ip = l.ac_ip),
events AS (
  SELECT odate, date_time, prov_id, user_name,
         CASE detail_info WHEN '请求Challenge此链接已建立' THEN 1 WHEN '请求Challenge被拒绝' THEN 2 ELSE 4 END AS err_type
  FROM joined_normal
  WHERE detail_info IN ('请求Challenge此链接已建立', '请求Challenge被拒绝', '请求Challenge有一个用户正在认证过程中，请稍后再试')
  UNION ALL
  SELECT j.odate, j.date_time, j.prov_id, j.user_name, 3
  FROM joined_normal j JOIN radius r
    ON j.date_time = r.date_time AND j.user_name = r.user_name AND j.ac_ip = r.nas_ip
  WHERE j.detail_info = '认证请求被拒绝' AND contains(r.result, 'Checking LM')
),
cba AS (
  SELECT odate, prov_id,
         CASE WHEN detail_info = '其他错误' THEN '其他错误(portal根据Acname参数无法找到对应的ACIP)' ELSE detail_info END AS err_reason,
         ac_ip AS nas_ip, CAST(count(*) AS BIGINT) AS err_num
  FROM joined_normal
  WHERE detail_info IN ('请求Challenge此链接已建立', '请求Challenge被拒绝', '请求Challenge有一个用户正在认证过程中，请稍后再试',
                        '请求Challenge，上线BAS错误', '接收AC/BAS响应包超时', 'AC名称不匹配', '用户上线且使用同一用户名和IP重复登录')
     OR (detail_info = '其他错误' AND err_type = 'AC_ERROR')
  GROUP BY ALL
),
auth_err AS (
  SELECT odate, prov_id,
         CAST(count(*) FILTER (WHERE detail_info = '认证请求被拒绝') AS BIGINT) AS connected_num,
         CAST(-1 AS BIGINT) AS blocked_num,
         CAST(count(*) FILTER (WHERE detail_info = '请求AUTH，上线BAS错误数') AS BIGINT) AS bas_err_num
  FROM joined_normal j
  WHERE detail_info IN ('认证请求被拒绝', '请求AUTH，上线BAS错误数')
    AND NOT EXISTS (SELECT 1 FROM radius r WHERE r.date_time = j.date_time AND r.user_name = j.user_name
                    AND r.nas_ip = j.ac_ip)
  GROUP BY ALL
),
seg_num AS (
  SELECT prov_id,
    CAST(split_part(start_ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(start_ip, '.', 2) AS BIGINT) * 65536
      + CAST(split_part(start_ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(start_ip, '.', 4) AS BIGINT) AS lo,
    CAST(split_part(end_ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(end_ip, '.', 2) AS BIGINT) * 65536
      + CAST(split_part(end_ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(end_ip, '.', 4) AS BIGINT) AS hi
  FROM ip_segments WHERE state = 'live'
),
rad_err AS (
  SELECT m.odate, s.prov_id, m.ac_ip,
         CAST(sum(limit3) AS BIGINT) AS limit3, CAST(sum(wrong_pwd) AS BIGINT) AS wrong_pwd,
         CAST(sum(dns_not_found) AS BIGINT) AS dns_not_found, CAST(sum(eap_timeout) AS BIGINT) AS eap_timeout
  FROM (
    SELECT l.odate, l.ac_ip,
      count(*) FILTER (WHERE cause = 'limit3') AS limit3, count(*) FILTER (WHERE cause = 'wrong_pwd') AS wrong_pwd,
      count(*) FILTER (WHERE cause = 'dns_not_found') AS dns_not_found,
      count(*) FILTER (WHERE cause = 'eap_timeout') AS eap_timeout
    FROM (SELECT DISTINCT odate, date_time, user_name, ac_ip FROM normal WHERE detail_info = '认证请求被拒绝') l
    JOIN (SELECT *, CASE WHEN contains(result, 'Can''t Found Roaming Domain') THEN 'dns_not_found'
                         WHEN contains(result, 'Checking LM') THEN 'limit3'
                         WHEN contains(result, 'Authen Attrib(ai-Service-Password) Check Error') THEN 'wrong_pwd'
                         WHEN contains(result, 'No Service response') THEN 'eap_timeout' END AS cause
          FROM radius) r
      ON l.date_time = r.date_time AND l.user_name = r.user_name AND l.ac_ip = r.nas_ip
    WHERE cause IS NOT NULL
    GROUP BY ALL
  ) m
  JOIN seg_num s ON (CAST(split_part(m.ac_ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(m.ac_ip, '.', 2) AS BIGINT) * 65536
      + CAST(split_part(m.ac_ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(m.ac_ip, '.', 4) AS BIGINT)) BETWEEN s.lo AND s.hi
  GROUP BY ALL
)
"""

ALL_CTES = f"WITH {PORTAL_CTES}, {RADIUS_CTES}"

LOAD_RADIUS_LOG = f"""{ALL_CTES}
SELECT odate, date_time, user_name, nas_ip, mac, result, result_type, authen_type FROM radius"""

PASSWORD_FAILURES_DAY = f"""{ALL_CTES}
SELECT g.odate, l.prov_id,
       CAST(count(*) FILTER (WHERE failed AND ok) AS BIGINT) AS part_failed_num,
       CAST(count(*) FILTER (WHERE failed AND NOT ok) AS BIGINT) AS all_failed_num
FROM (SELECT odate, user_name, ac_ip, bool_or(detail_info = '用户密码错误') AS failed,
             bool_or(detail_info = '认证成功') AS ok
      FROM normal GROUP BY ALL) g
JOIN live_ac l ON g.ac_ip = l.ac_ip GROUP BY ALL"""

CARRIER_MIX_DAY = f"""{ALL_CTES},
pref AS (SELECT msisdn_header, bool_or(provider_id = 1) AS home FROM carrier_prefixes GROUP BY ALL),
cls AS (
  SELECT n.odate, n.ac_ip,
    CASE WHEN NOT regexp_full_match(substring(CASE WHEN starts_with(n.user_name, 'jt.') THEN substring(n.user_name, 4)
                                                   ELSE n.user_name END, 1, 11), '[0-9]{{11}}') OR n.user_name IS NULL THEN 3
         WHEN EXISTS (SELECT 1 FROM pref p WHERE p.home AND starts_with(substring(CASE WHEN starts_with(n.user_name, 'jt.')
              THEN substring(n.user_name, 4) ELSE n.user_name END, 1, 11), p.msisdn_header)) THEN 1
         WHEN EXISTS (SELECT 1 FROM pref p WHERE starts_with(substring(CASE WHEN starts_with(n.user_name, 'jt.')
              THEN substring(n.user_name, 4) ELSE n.user_name END, 1, 11), p.msisdn_header)) THEN 2
         ELSE 3 END AS mn_flag
  FROM normal n
)
SELECT c.odate, l.prov_id,
       CAST(count(*) FILTER (WHERE mn_flag = 1) AS BIGINT) AS mobile_num,
       CAST(count(*) FILTER (WHERE mn_flag = 2) AS BIGINT) AS other_num,
       CAST(count(*) FILTER (WHERE mn_flag = 3) AS BIGINT) AS err_num
FROM cls c JOIN live_ac l ON c.ac_ip = l.ac_ip GROUP BY ALL"""

STATUS_FAILURES_DAY = f"""{ALL_CTES}
SELECT n.odate, s.bms_node_id AS prov_id,
       CAST(count(*) FILTER (WHERE s.bms_subscription_status = 3) AS BIGINT) AS default_lock_num,
       CAST(count(*) FILTER (WHERE s.bms_subscription_status = 1) AS BIGINT) AS flow_lock_num,
       CAST(count(*) FILTER (WHERE s.bms_subscription_status = 2) AS BIGINT) AS cancel_lock_num
FROM normal n
JOIN subscriptions s
  ON s.bms_user_name = CASE WHEN strpos(n.user_name, '@') > 1 THEN split_part(n.user_name, '@', 1) ELSE n.user_name END
 AND s.bms_create_time >= CAST(n.odate AS TIMESTAMP) AND s.bms_create_time <= CAST(n.odate AS TIMESTAMP) + INTERVAL 1 DAY
 AND s.bms_subscription_status IN (1, 2, 3)
JOIN live_ac l ON l.ac_ip = n.ac_ip AND l.prov_id = s.bms_node_id
WHERE n.detail_info = '用户状态错误'
GROUP BY ALL"""

CHALLENGE_ERRORS_BY_CONTROLLER_DAY = f"""{ALL_CTES}
SELECT odate, prov_id, err_reason, nas_ip, err_num FROM cba"""

CHALLENGE_ERRORS_DAY = f"""{ALL_CTES}
SELECT odate, prov_id,
  CAST(coalesce(sum(err_num) FILTER (WHERE err_reason = '请求Challenge此链接已建立'), 0) AS BIGINT) AS connected,
  CAST(coalesce(sum(err_num) FILTER (WHERE err_reason = '请求Challenge被拒绝'), 0) AS BIGINT) AS rejected,
  CAST(coalesce(sum(err_num) FILTER (WHERE err_reason = '请求Challenge有一个用户正在认证过程中，请稍后再试'), 0) AS BIGINT) AS blocked,
  CAST(coalesce(sum(err_num) FILTER (WHERE err_reason = '其他错误(portal根据Acname参数无法找到对应的ACIP)'), 0) AS BIGINT) AS no_acip_found,
  CAST(coalesce(sum(err_num) FILTER (WHERE err_reason = '请求Challenge，上线BAS错误'), 0) AS BIGINT) AS bas_err,
  CAST(coalesce(sum(err_num) FILTER (WHERE err_reason = '接收AC/BAS响应包超时'), 0) AS BIGINT) AS timeout,
  CAST(coalesce(sum(err_num) FILTER (WHERE err_reason = 'AC名称不匹配'), 0) AS BIGINT) AS acname_not_matched,
  CAST(coalesce(sum(err_num) FILTER (WHERE err_reason = '用户上线且使用同一用户名和IP重复登录'), 0) AS BIGINT) AS dup_login
FROM cba GROUP BY ALL"""

CHALLENGE_ERROR_EVENTS_DAY = f"""{ALL_CTES}
SELECT odate, date_time, prov_id, user_name, CAST(err_type AS INTEGER) AS err_type FROM events"""

ERRORS_WHILE_ONLINE_DAY = f"""{ALL_CTES}
SELECT e.odate, e.prov_id, CAST(e.err_type AS INTEGER) AS err_type, CAST(count(*) AS BIGINT) AS err_num
FROM events e JOIN usage u ON e.odate = u.odate AND e.user_name = u.user_name
WHERE e.err_type IN (1, 2, 3) GROUP BY ALL"""

COOKIE_CONFLICTS_DAY = f"""{ALL_CTES}
SELECT e.odate, e.prov_id, CAST(count(DISTINCT e.user_name) AS BIGINT) AS err_num,
       CAST(count(c.bms_user_name) AS BIGINT) AS cookie_num
FROM events e LEFT JOIN wlan_cookies c
  ON c.bms_user_name = e.user_name AND CAST(c.time_stamp AS DATE) = e.odate
WHERE e.err_type = 4 GROUP BY ALL"""

AUTH_ERRORS_DAY = f"""{ALL_CTES}
SELECT odate, prov_id, connected_num, blocked_num, bas_err_num FROM auth_err"""

RADIUS_ERRORS_DAY = f"""{ALL_CTES}
SELECT odate, prov_id, ac_ip, limit3, wrong_pwd, dns_not_found, eap_timeout FROM rad_err"""


_FAILURES = [c for c, _ in OUTCOME_SQL[:-1]] + ["other_errors"]

FAILURE_SHIFT_DAY = f"""WITH
totals AS (
  SELECT odate, prov_id, sum(failed_total + other_errors + success_total) AS attempts,
         {", ".join(f"sum({c}) AS {c}" for c in _FAILURES)}
  FROM ({NORMAL_OUTCOMES_DAY}) GROUP BY ALL
),
shares AS (UNPIVOT totals ON {", ".join(_FAILURES)} INTO NAME failure VALUE failures)
SELECT a.odate, a.prov_id, a.failure, CAST(a.attempts AS BIGINT) AS attempts, CAST(a.failures AS BIGINT) AS failures,
       a.failures / a.attempts AS share, sum(b.failures) / sum(b.attempts) AS base_share
FROM shares a LEFT JOIN shares b ON b.prov_id = a.prov_id AND b.failure = a.failure
 AND b.odate < a.odate AND b.odate >= a.odate - 7
GROUP BY ALL"""

CONTROLLER_LOOKUP_GAPS = f"""WITH {PORTAL_CTES}, {RADIUS_CTES},
seen AS (
  SELECT ac_ip, date_time AS moment, 'login' AS source, NULL AS node_id FROM attempts
  UNION ALL SELECT nas_ip, date_time, 'radius', NULL FROM radius
  UNION ALL SELECT trim(nas_ip), start_time, 'session', node_id FROM usage_records
  WHERE node_id IS NOT NULL AND bms_node_id IS NOT NULL AND time_stamp IS NOT NULL
),
homes AS (
  SELECT ac_ip, node_id FROM seen WHERE source = 'session' GROUP BY ac_ip, node_id
  QUALIFY row_number() OVER (PARTITION BY ac_ip ORDER BY count(*) DESC, node_id) = 1
)
SELECT s.ac_ip, (SELECT count(*) FROM controllers c WHERE c.ac_ip = s.ac_ip AND c.state = 'live') AS live_entries,
       (SELECT count(*) FROM controllers c WHERE c.ac_ip = s.ac_ip AND c.state = 'pending') AS pending_entries,
       count(*) FILTER (WHERE source = 'login') AS login_attempts,
       count(*) FILTER (WHERE source = 'radius') AS radius_requests, count(*) FILTER (WHERE source = 'session') AS sessions,
       min(moment) AS first_seen, max(moment) AS last_seen, any_value(h.node_id) AS prov_id
FROM seen s LEFT JOIN homes h ON h.ac_ip = s.ac_ip
WHERE regexp_full_match(s.ac_ip, '{IPV4_RE}') GROUP BY s.ac_ip HAVING live_entries <> 1"""
