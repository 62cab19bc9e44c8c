"""Reference SQL (DuckDB dialect) stating what the portal jobs return.

Each constant is a complete query over the input tables registered as views
under their own names.  The test suite runs them with DuckDB and compares the
results with the Spark jobs in ``portal.py``.
"""

IPV4_RE = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])){3}"

PORTAL_CTES = f"""
portal_stripped AS (
  SELECT CAST(date_time AS DATE) AS odate, date_time,
         trim(user_name, '{{}}|') AS user_name, trim(user_ip, '{{}}|') AS user_ip,
         trim(ac_ip, '{{}}|') AS ac_ip, substring(trim(op_type, '{{}}|'), 1, 100) AS op_type,
         trim(stype, '{{}}|') AS stype, trim(err_type, '{{}}|') AS err_type,
         substring(trim(detail_info, '{{}}|'), 1, 100) AS detail_info,
         trim(user_agent, '{{}}|') AS user_agent
  FROM portal_log WHERE date_time IS NOT NULL AND ac_ip IS NOT NULL
),
portal AS (
  SELECT odate, date_time, user_name,
         CASE WHEN regexp_full_match(user_ip, '{IPV4_RE}') THEN user_ip END AS user_ip,
         CASE WHEN regexp_full_match(ac_ip, '{IPV4_RE}') THEN ac_ip END AS ac_ip,
         op_type, stype, err_type, detail_info, user_agent
  FROM portal_stripped
),
attempts AS (SELECT * FROM portal WHERE op_type = 'webauth_logon' AND ac_ip IS NOT NULL),
t1 AS (
  SELECT odate, user_ip, ac_ip FROM attempts WHERE user_ip IS NOT NULL
  GROUP BY odate, user_ip, ac_ip HAVING count(*) > 1000
),
rest1 AS (
  SELECT a.* FROM attempts a WHERE NOT EXISTS (
    SELECT 1 FROM t1 WHERE t1.odate = a.odate AND t1.user_ip = a.user_ip AND t1.ac_ip = a.ac_ip)
),
t2 AS (
  SELECT odate, user_ip FROM rest1 WHERE user_ip IS NOT NULL
  GROUP BY odate, user_ip HAVING count(*) > 100
),
rest2 AS (
  SELECT r.* FROM rest1 r WHERE NOT EXISTS (
    SELECT 1 FROM t2 WHERE t2.odate = r.odate AND t2.user_ip = r.user_ip)
),
heavy AS (
  SELECT odate, user_name FROM rest2 GROUP BY odate, user_name
  HAVING count(*) FILTER (WHERE detail_info = '用户密码错误') > 50
),
t3rows AS (
  SELECT r.* FROM rest2 r WHERE r.user_name IS NOT NULL AND EXISTS (
    SELECT 1 FROM heavy h WHERE h.odate = r.odate AND h.user_name = r.user_name)
),
normal AS (
  SELECT r.* FROM rest2 r WHERE NOT EXISTS (
    SELECT 1 FROM heavy h WHERE h.odate = r.odate AND h.user_name IS NOT DISTINCT FROM r.user_name)
),
none_rows AS (
  SELECT r.* FROM rest2 r WHERE r.user_name IS NULL AND EXISTS (
    SELECT 1 FROM heavy h WHERE h.odate = r.odate AND h.user_name IS NULL)
),
t1rows AS (
  SELECT a.* FROM attempts a WHERE EXISTS (
    SELECT 1 FROM t1 WHERE t1.odate = a.odate AND t1.user_ip = a.user_ip AND t1.ac_ip = a.ac_ip)
),
t2rows AS (
  SELECT r.* FROM rest1 r WHERE EXISTS (
    SELECT 1 FROM t2 WHERE t2.odate = r.odate AND t2.user_ip = r.user_ip)
),
live_ac AS (SELECT ac_ip, ac_prov_id AS prov_id FROM controllers WHERE state = 'live')
"""

USER_TYPE = """CAST(CASE WHEN regexp_full_match({c}, '[0-9]{{11}}') THEN 1
  WHEN contains(upper({c}), 'EDU.') THEN 2 WHEN contains(upper({c}), 'STARBUCKS') THEN 3 ELSE 4 END AS INTEGER)"""


def login_type_sql(c: str, m3: str = "CLT") -> str:
    return (f"CAST(CASE WHEN contains(upper({c}), 'WEB.PC') THEN 1 WHEN contains(upper({c}), 'WEB.MOBILE') THEN 2 "
            f"WHEN contains(upper({c}), '{m3}.PC') THEN 3 WHEN contains(upper({c}), '{m3}.MOBILE') THEN 4 ELSE 0 END AS INTEGER)")


def _tier_sql(rows: str) -> str:
    return f"""WITH {PORTAL_CTES}
SELECT odate, user_ip, ac_ip, stype, err_type, detail_info, user_agent,
       {USER_TYPE.format(c='user_name')} AS user_type, {login_type_sql('user_name')} AS login_type,
       CAST(count(*) AS BIGINT) AS num
FROM {rows} GROUP BY ALL"""


LOAD_PORTAL_LOG = f"""WITH {PORTAL_CTES}
SELECT odate, date_time, user_name, user_ip, ac_ip, op_type, stype, err_type, detail_info, user_agent
FROM portal"""

FIXED_PARAM_ATTACKS_DAY = _tier_sql("t1rows")
IP_ATTACKS_DAY = _tier_sql("t2rows")
ACCOUNT_ATTACKS_DAY = _tier_sql("t3rows")

NORMAL_LOGINS_DAY = f"""WITH {PORTAL_CTES}
SELECT odate, date_time, user_name, user_ip, ac_ip, stype, err_type, detail_info, user_agent FROM normal"""

SPLIT_PORTAL_LOGINS_DAY = f"""WITH {PORTAL_CTES}
SELECT odate, login_class, CAST(count(*) AS BIGINT) AS attempts FROM (
  SELECT odate, 'fixed_param' AS login_class FROM t1rows
  UNION ALL SELECT odate, 'ip' FROM t2rows
  UNION ALL SELECT odate, 'account' FROM t3rows
  UNION ALL SELECT odate, 'normal' FROM normal
  UNION ALL SELECT odate, 'none' FROM none_rows
) GROUP BY ALL"""

SUCCESSFUL_LOGINS_DAY = f"""WITH {PORTAL_CTES}
SELECT odate, date_time,
       CASE WHEN strpos(user_name, '@') > 1 THEN split_part(user_name, '@', 1) ELSE user_name END AS user_name,
       user_agent
FROM attempts WHERE detail_info = '认证成功'"""

# (column, message, extra condition) of the 24 login outcomes, in report order.
OUTCOME_SQL = [
    ("acname_not_matched", "detail_info = 'AC名称不匹配'"),
    ("obs_failed", "detail_info = 'OBS访问失败'"),
    ("other_obs_failed", "detail_info = '其他错误' AND err_type = 'OBS_ERROR'"),
    ("no_subscription", "detail_info = '用户没有订购业务'"),
    ("wrong_pwd", "detail_info = '用户密码错误'"),
    ("wrong_status", "detail_info = '用户状态错误'"),
    ("other_portal_failed", "detail_info = '其他错误' AND err_type = 'PORTAL_ERROR'"),
    ("auto_expired", "detail_info = '自动认证已过期(cookie)'"),
    ("pwd_expired", "detail_info = '动态密码有效期过期'"),
    ("dup_ip_user", "detail_info = '用户上线且使用同一用户名和IP重复登录'"),
    ("dup_auth", "detail_info = '用户先上线,然后用另一名字在同一客户机器再认证'"),
    ("auth_rejected", "detail_info = '认证请求被拒绝' AND stype = 'PT115'"),
    ("no_wlan_time", "detail_info = '用户没有可用时长'"),
    ("card_expired", "detail_info = '用户卡无效'"),
    ("obs_resp_expired", "detail_info = '读取OBS响应包超时'"),
    ("ac_bas_resp_expired", "detail_info = '接收AC/BAS响应包超时'"),
    ("other_failed", "detail_info = '其他错误' AND err_type = 'AC_ERROR'"),
    ("auth_bas_err", "detail_info = '请求auth，上线BAS错误'"),
    ("cha_bas_err", "detail_info = '请求Challenge，上线BAS错误'"),
    ("cha_rejected", "detail_info = '请求Challenge被拒绝'"),
    ("cha_connected", "detail_info = '请求Challenge此链接已建立'"),
    ("auth_blocked", "detail_info = '请求Challenge有一个用户正在认证过程中，请稍后再试'"),
    ("starbuck_auth_rejected", "detail_info = '认证请求被拒绝' AND stype = 'PT999'"),
    ("success_total", "detail_info = '认证成功'"),
]
_FAILED = " + ".join(c for c, _ in OUTCOME_SQL[:-1])
_OUT_COLS = ", ".join(c for c, _ in OUTCOME_SQL[:-1])


def _outcome_sums(weight: str) -> str:
    return ",\n  ".join(f"CAST(coalesce(sum(CASE WHEN {cond} THEN {weight} ELSE 0 END), 0) AS BIGINT) AS {c}"
                        for c, cond in OUTCOME_SQL)


NORMAL_OUTCOMES_DAY = f"""WITH {PORTAL_CTES},
agg AS (
  SELECT n.odate, l.prov_id, {USER_TYPE.format(c='n.user_name')} AS user_type,
         {login_type_sql('n.user_name', 'CTL')} AS login_type,
         CAST(count(*) AS BIGINT) AS total,
  {_outcome_sums('1')}
  FROM normal n JOIN live_ac l ON n.ac_ip = l.ac_ip GROUP BY ALL
)
SELECT odate, prov_id, user_type, login_type, {_OUT_COLS},
       total - ({_FAILED}) - success_total AS other_errors, {_FAILED} AS failed_total, success_total
FROM agg"""

ATTACK_CTE = f"""
tiers AS (
  SELECT 1 AS scan_type, * FROM ({FIXED_PARAM_ATTACKS_DAY.replace('WITH ' + PORTAL_CTES, '')})
  UNION ALL SELECT 2, * FROM ({IP_ATTACKS_DAY.replace('WITH ' + PORTAL_CTES, '')})
  UNION ALL SELECT 3, * FROM ({ACCOUNT_ATTACKS_DAY.replace('WITH ' + PORTAL_CTES, '')})
),
attack_agg AS (
  SELECT t.odate, CAST(t.scan_type AS INTEGER) AS scan_type, l.prov_id, t.user_type, t.login_type,
         CAST(sum(num) AS BIGINT) AS scan_num,
  {_outcome_sums('num')}
  FROM tiers t JOIN live_ac l ON t.ac_ip = l.ac_ip GROUP BY ALL
),
attack_outcomes AS (
  SELECT odate, scan_type, prov_id, user_type, login_type, scan_num, {_OUT_COLS},
         scan_num - ({_FAILED}) - success_total AS other_errors, {_FAILED} AS failed_total, success_total
  FROM attack_agg
)"""

ATTACK_OUTCOMES_DAY = f"""WITH {PORTAL_CTES}, {ATTACK_CTE}
SELECT * FROM attack_outcomes"""

ATTACK_OUTCOMES_LONG_DAY = f"""WITH {PORTAL_CTES}, {ATTACK_CTE}
SELECT odate, prov_id, scan_type, CAST(err_type AS INTEGER) AS err_type, CAST(err_num AS BIGINT) AS err_num
FROM (
""" + "\n  UNION ALL ".join(
    f"SELECT odate, prov_id, scan_type, {i} AS err_type, {c} AS err_num FROM attack_outcomes"
    for i, c in enumerate([
        "acname_not_matched", "obs_failed", "other_obs_failed", "no_subscription", "wrong_pwd",
        "wrong_status", "other_portal_failed", "auto_expired", "pwd_expired", "dup_ip_user",
        "dup_auth", "auth_rejected", "no_wlan_time", "card_expired", "obs_resp_expired",
        "ac_bas_resp_expired", "other_failed", "auth_bas_err", "cha_bas_err", "cha_rejected",
        "cha_connected", "auth_blocked", "starbuck_auth_rejected", "success_total"], start=1)) + "\n)"
