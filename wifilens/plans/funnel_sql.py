"""Reference SQL (DuckDB dialect) for the two authentication funnels.

Each constant is a complete query over the input tables registered as views
under their own names; the test suite compares them with the funnel jobs.
"""

from . import portal_sql as P
from .diagnosis_sql import RADIUS_CTES
from .traffic_sql import TRAFFIC_CTES

_NORMAL_OUT = P.NORMAL_OUTCOMES_DAY.split(f"WITH {P.PORTAL_CTES},", 1)[1]
_NORMAL_AGG, _NORMAL_SELECT = _NORMAL_OUT.rsplit(")\nSELECT", 1)

FUNNEL_CTES = f"""WITH {P.PORTAL_CTES}, {RADIUS_CTES}, {TRAFFIC_CTES}, {P.ATTACK_CTE},
{_NORMAL_AGG}),
normal_out AS (SELECT{_NORMAL_SELECT}),
cha AS (
  SELECT odate, prov_id, sum(err_num) AS f FROM cba GROUP BY ALL
),
pushed AS (
  SELECT d.odate, l.prov_id, count(*) AS m
  FROM (SELECT CAST(date_time AS DATE) AS odate, ac_ip FROM portal WHERE user_ip IS NOT NULL
        UNION ALL
        SELECT CAST(date_time AS DATE) - 1, ac_ip FROM portal
        WHERE user_ip IS NOT NULL AND date_time = CAST(CAST(date_time AS DATE) AS TIMESTAMP)) d
  JOIN live_ac l ON d.ac_ip = l.ac_ip GROUP BY ALL
)
"""

_NET = "obs_failed + obs_resp_expired + ac_bas_resp_expired + auth_bas_err + cha_bas_err"

STEP_STATUS_DAY = FUNNEL_CTES + f""",
s4 AS (SELECT odate, prov_id, sum(success_total) AS s, sum(failed_total) AS f FROM normal_out GROUP BY ALL),
s5 AS (SELECT s4.odate, s4.prov_id, s4.s - c.f AS s, c.f FROM s4 JOIN cha c ON c.odate = s4.odate AND c.prov_id = s4.prov_id),
s6 AS (SELECT s5.odate, s5.prov_id, s5.s - (a.connected_num + a.blocked_num + a.bas_err_num) AS s,
              a.connected_num + a.blocked_num + a.bas_err_num AS f
       FROM s5 JOIN auth_err a ON a.odate = s5.odate AND a.prov_id = s5.prov_id),
s7 AS (SELECT s6.odate, s6.prov_id, s6.s - (r.limit3 + r.wrong_pwd + r.dns_not_found + r.eap_timeout) AS s,
              r.limit3 + r.wrong_pwd + r.dns_not_found + r.eap_timeout AS f
       FROM s6 JOIN rad_err r ON r.odate = s6.odate AND r.prov_id = s6.prov_id),
steps AS (
  SELECT odate, prov_id, 1 AS step, success_num AS s, pv_num - success_num AS f, 0 AS nf FROM traffic
  UNION ALL
  SELECT t.odate, t.prov_id, 2, p.m, t.success_num - p.m, 0 FROM traffic t JOIN pushed p
    ON p.odate = t.odate AND p.prov_id = t.prov_id
  UNION ALL
  SELECT a.odate, a.prov_id, 3, sum(a.success_total + n.success_total), sum(a.failed_total + n.failed_total),
         sum(a.network + n.network)
  FROM (SELECT *, {_NET} AS network FROM attack_outcomes) a JOIN (SELECT *, {_NET} AS network FROM normal_out) n
    ON a.odate = n.odate AND a.prov_id = n.prov_id GROUP BY a.odate, a.prov_id
  UNION ALL SELECT odate, prov_id, 4, s, f, 0 FROM s4
  UNION ALL SELECT odate, prov_id, 5, s, f, 0 FROM s5
  UNION ALL SELECT odate, prov_id, 6, s, f, 0 FROM s6
  UNION ALL SELECT odate, prov_id, 7, s, f, 0 FROM s7
)
SELECT odate, prov_id, CAST(step AS INTEGER) AS step, CAST(s AS BIGINT) AS success_num, CAST(f AS BIGINT) AS failed_num,
       CAST(nf AS BIGINT) AS network_failed_num
FROM steps"""

AUTH_FUNNEL_DAY = FUNNEL_CTES + """,
n AS (SELECT odate, prov_id, sum(other_errors + failed_total + success_total) AS nn,
             sum(obs_failed + other_obs_failed + no_subscription + wrong_pwd + wrong_status + other_portal_failed
                 + auto_expired + pwd_expired + no_wlan_time + card_expired) AS ff
      FROM normal_out GROUP BY ALL),
s AS (SELECT odate, prov_id, sum(other_errors + failed_total + success_total) AS ss FROM attack_outcomes GROUP BY ALL),
a AS (SELECT odate, prov_id, sum(connected_num + blocked_num + bas_err_num) AS aa FROM auth_err GROUP BY ALL),
r AS (SELECT odate, prov_id, sum(limit3 + wrong_pwd + dns_not_found + eap_timeout) AS rr FROM rad_err GROUP BY ALL)
SELECT t.odate, t.prov_id, t.pv_num AS portal_index_request, t.success_num AS ac_push_portal,
  CAST(coalesce(s.ss + n.nn, 0) AS BIGINT) AS all_login_request,
  CAST(coalesce(n.nn, 0) AS BIGINT) AS normal_login_request,
  CAST(coalesce(n.nn - n.ff, 0) AS BIGINT) AS cha_request,
  CAST(coalesce(n.nn - n.ff - c.f, 0) AS BIGINT) AS auth_request,
  CAST(coalesce(n.nn - n.ff - c.f - a.aa, 0) AS BIGINT) AS radius_request,
  CAST(coalesce(n.nn - n.ff - c.f - a.aa - r.rr, 0) AS BIGINT) AS auth_success
FROM traffic t
LEFT JOIN n ON n.odate = t.odate AND n.prov_id = t.prov_id
LEFT JOIN s ON s.odate = t.odate AND s.prov_id = t.prov_id
LEFT JOIN cha c ON c.odate = t.odate AND c.prov_id = t.prov_id
LEFT JOIN a ON a.odate = t.odate AND a.prov_id = t.prov_id
LEFT JOIN r ON r.odate = t.odate AND r.prov_id = t.prov_id"""
