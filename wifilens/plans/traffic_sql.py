"""Reference SQL (DuckDB dialect) for the web traffic and online-address jobs.

Each constant is a complete query over the input tables registered as views
under their own names; the test suite compares them with ``traffic.py``.
"""

from .diagnosis_sql import RADIUS_CTES
from .portal_sql import IPV4_RE, PORTAL_CTES


def _ip_num(c: str) -> str:
    return (f"(CAST(split_part({c}, '.', 1) AS BIGINT) * 16777216 + CAST(split_part({c}, '.', 2) AS BIGINT) * 65536"
            f" + CAST(split_part({c}, '.', 3) AS BIGINT) * 256 + CAST(split_part({c}, '.', 4) AS BIGINT))")


TRAFFIC_CTES = f"""
access_split AS (
  SELECT list_transform(
      string_split(replace(regexp_replace(line, '@([\\s\\S])', chr(57344) || '\\1', 'g'),
                           chr(57344) || ']', chr(57345)), ']'),
      lambda x: CASE WHEN x = '@' THEN NULL ELSE replace(replace(x, chr(57345), ']'), chr(57344), '') END) AS f
  FROM raw_lines WHERE feed = 'access' AND NOT contains(line, chr(65533))
),
access_req AS (
  SELECT CASE WHEN strpos(f[1], ' - - [') > 0 THEN trim(substring(f[1], 1, strpos(f[1], ' - - [') - 1)) END AS user_ip,
         CAST(try_strptime(substring(f[1], strpos(f[1], ' - - [') + 6, 11), '%d/%b/%Y') AS DATE) AS odate,
         CASE WHEN contains(f[2], ' 200 ') THEN 200 ELSE -1 END AS status_code, f[2] AS request
  FROM access_split WHERE len(f) = 2 AND strpos(f[1], ' - - [') > 0
),
hits AS (
  SELECT a.odate, a.user_ip, CAST(coalesce(p.page_id, -1) AS INTEGER) AS page_type,
         CAST(a.status_code AS INTEGER) AS status_code, CAST(count(*) AS BIGINT) AS p_count
  FROM access_req a LEFT JOIN portal_pages p ON contains(a.request, p.page_url)
  WHERE a.odate IS NOT NULL GROUP BY ALL
),
located AS (
  SELECT h.odate, s.prov_id, h.user_ip, h.page_type, h.status_code, CAST(sum(h.p_count) AS BIGINT) AS p_count
  FROM hits h JOIN seg_num s ON {_ip_num('h.user_ip')} BETWEEN s.lo AND s.hi
  WHERE regexp_full_match(h.user_ip, '{IPV4_RE}') GROUP BY ALL
),
online AS (
  SELECT o.odate, CAST(coalesce(s.prov_id, -1) AS INTEGER) AS prov_id, o.user_ip
  FROM (SELECT DISTINCT odate, user_ip FROM portal WHERE op_type = 'webauth_logon' AND user_ip IS NOT NULL) o
  LEFT JOIN seg_num s ON {_ip_num('o.user_ip')} BETWEEN s.lo AND s.hi
),
addr AS (
  SELECT odate, user_ip, bool_or(page_type = 1) AS home, bool_or(page_type NOT IN (-1, 1)) AS intro
  FROM located GROUP BY ALL
),
flags AS (
  SELECT k.odate, k.prov_id, k.user_ip,
    CAST(CASE WHEN k.ok AND a.home AND NOT EXISTS (SELECT 1 FROM online o WHERE o.odate = k.odate AND o.user_ip = k.user_ip)
         THEN 1 ELSE 0 END AS INTEGER) AS potential_user,
    CAST(CASE WHEN a.intro THEN 1 ELSE 0 END AS INTEGER) AS intro_page,
    CAST(CASE WHEN a.home THEN 1 ELSE 0 END AS INTEGER) AS uv_flag
  FROM (SELECT odate, prov_id, user_ip, bool_or(status_code = 200) AS ok FROM located GROUP BY ALL) k
  JOIN addr a ON a.odate = k.odate AND a.user_ip = k.user_ip
),
traffic AS (
  SELECT h.odate, h.prov_id, h.success_num, h.pv_num, h.uv_num,
         CAST(coalesce(v.pot, 0) AS BIGINT) AS potential_user_num, CAST(coalesce(v.pot_intro, 0) AS BIGINT) AS intro_page_num
  FROM (SELECT odate, prov_id,
          CAST(coalesce(sum(p_count) FILTER (WHERE page_type = 1 AND status_code = 200), 0) AS BIGINT) AS success_num,
          CAST(coalesce(sum(p_count) FILTER (WHERE page_type = 1), 0) AS BIGINT) AS pv_num,
          CAST(count(DISTINCT user_ip) FILTER (WHERE page_type = 1 AND status_code = 200) AS BIGINT) AS uv_num
        FROM located GROUP BY ALL) h
  LEFT JOIN (SELECT odate, prov_id, count(*) FILTER (WHERE potential_user = 1) AS pot,
                    count(*) FILTER (WHERE potential_user = 1 AND intro_page = 1) AS pot_intro
             FROM flags GROUP BY ALL) v ON v.odate = h.odate AND v.prov_id = h.prov_id
),
intro_day AS (SELECT odate, prov_id, page_type, user_ip, p_count FROM located WHERE page_type > 1),
intro_month AS (
  SELECT date_trunc('month', i.odate) AS odate, i.prov_id, i.user_ip, i.page_type, CAST(sum(i.p_count) AS BIGINT) AS p_count
  FROM intro_day i
  WHERE NOT EXISTS (SELECT 1 FROM online o WHERE date_trunc('month', o.odate) = date_trunc('month', i.odate)
                    AND o.user_ip = i.user_ip)
  GROUP BY ALL
)
"""

ALL_CTES = f"WITH {PORTAL_CTES}, {RADIUS_CTES}, {TRAFFIC_CTES}"

LOAD_ACCESS_LOG = f"{ALL_CTES}\nSELECT odate, user_ip, page_type, status_code, p_count FROM hits"
LOCATE_ACCESS_HITS = f"{ALL_CTES}\nSELECT odate, prov_id, user_ip, page_type, status_code, p_count FROM located"
ONLINE_IPS_DAY = f"{ALL_CTES}\nSELECT odate, prov_id, user_ip FROM online"
ONLINE_IP_COUNT_DAY = f"""{ALL_CTES}
SELECT odate, prov_id, CAST(count(*) AS BIGINT) AS user_ip_num FROM online WHERE prov_id <> -1 GROUP BY ALL"""
ONLINE_IP_COUNT_MONTH = f"""{ALL_CTES}
SELECT CAST(date_trunc('month', odate) AS DATE) AS odate, prov_id, CAST(count(DISTINCT user_ip) AS BIGINT) AS user_ip_num
FROM online WHERE prov_id <> -1 GROUP BY ALL"""
VISITOR_FLAGS_DAY = f"{ALL_CTES}\nSELECT odate, prov_id, user_ip, potential_user, intro_page, uv_flag FROM flags"
PORTAL_TRAFFIC_DAY = f"""{ALL_CTES}
SELECT odate, prov_id, success_num, pv_num, uv_num, potential_user_num, intro_page_num FROM traffic"""
PORTAL_TRAFFIC_MONTH = f"""{ALL_CTES},
per_ip AS (
  SELECT CAST(date_trunc('month', odate) AS DATE) AS m, prov_id, user_ip, max(uv_flag) AS uv, min(potential_user) AS pot,
         max(intro_page) AS intro
  FROM flags GROUP BY ALL
),
people AS (
  SELECT m, prov_id, count(*) FILTER (WHERE uv = 1) AS uv_num, count(*) FILTER (WHERE pot = 1) AS potential_user_num,
         count(*) FILTER (WHERE pot = 1 AND intro = 1) AS intro_page_num
  FROM per_ip GROUP BY ALL
),
hits_m AS (
  SELECT CAST(date_trunc('month', odate) AS DATE) AS m, prov_id, sum(success_num) AS success_num, sum(pv_num) AS pv_num
  FROM traffic GROUP BY ALL
)
SELECT coalesce(h.m, p.m) AS odate, coalesce(h.prov_id, p.prov_id) AS prov_id,
       CAST(coalesce(h.success_num, 0) AS BIGINT) AS success_num, CAST(coalesce(h.pv_num, 0) AS BIGINT) AS pv_num,
       CAST(coalesce(p.uv_num, 0) AS BIGINT) AS uv_num, CAST(coalesce(p.potential_user_num, 0) AS BIGINT) AS potential_user_num,
       CAST(coalesce(p.intro_page_num, 0) AS BIGINT) AS intro_page_num
FROM hits_m h FULL JOIN people p ON h.m = p.m AND h.prov_id = p.prov_id"""
INTRO_VISITS_DAY = f"{ALL_CTES}\nSELECT odate, prov_id, page_type, user_ip, p_count FROM intro_day"
PAGE_STATS_DAY = f"""{ALL_CTES}
SELECT odate, prov_id, page_type, CAST(count(DISTINCT user_ip) AS BIGINT) AS potential_user_num,
       CAST(sum(p_count) AS BIGINT) AS intro_page_num
FROM intro_day GROUP BY ALL"""
INTRO_VISITS_MONTH = f"""{ALL_CTES}
SELECT CAST(odate AS DATE) AS odate, prov_id, user_ip, page_type, p_count FROM intro_month"""
PAGE_STATS_MONTH = f"""{ALL_CTES}
SELECT CAST(odate AS DATE) AS odate, prov_id, page_type, CAST(count(*) AS BIGINT) AS potential_user_num,
       CAST(sum(p_count) AS BIGINT) AS intro_page_num
FROM intro_month GROUP BY ALL"""
