"""Reference SQL (DuckDB dialect) for feed quarantine and the provisioning loader.

Each constant is a complete query over the input tables registered as views
under their own names; the test suite compares them with ``feeds.py``.
"""


def _split(delim: str, esc_pattern: str, null_marker: str) -> str:
    """Escape-aware split of ``line`` into a list, applying the null marker."""
    return (f"list_transform(string_split(replace(regexp_replace(line, '{esc_pattern}([\\s\\S])', chr(57344) || '\\1', 'g'), "
            f"chr(57344) || '{delim}', chr(57345)), '{delim}'), lambda x: CASE WHEN x = {null_marker} THEN NULL "
            f"ELSE replace(replace(x, chr(57345), '{delim}'), chr(57344), '') END)")


# Escape-tagged form of the null marker: backslash-N becomes mark + 'N'.
_TAGGED_BACKSLASH_N = "chr(57344) || 'N'"

SPLIT_CTES = f"""
split_lines AS (
  SELECT feed, src_file, line_no, line,
    CASE feed
      WHEN 'access' THEN {_split(']', '@', "'@'")}
      WHEN 'radius' THEN {_split('[', '\\\\', "' '")}
      ELSE {_split('{', '\\\\', _TAGGED_BACKSLASH_N)}
    END AS f,
    CASE feed WHEN 'access' THEN 2 WHEN 'radius' THEN 3 WHEN 'cboss' THEN 21 ELSE 20 END AS n
  FROM raw_lines
),
judged AS (
  SELECT *, CASE WHEN contains(line, chr(65533)) THEN 'bad_encoding'
                 WHEN len(f) > n OR (feed IN ('access', 'radius') AND len(f) < n) THEN 'field_count' END AS reason
  FROM split_lines
)
"""

QUARANTINE_FEED_REJECTS = f"""WITH {SPLIT_CTES}
SELECT feed, src_file, line_no, line AS raw, reason FROM judged WHERE reason IS NOT NULL"""


def _s(i: int) -> str:
    return f"trim(f[{i}], '}} ')"


def _layout(feed: str, codes: str, log_fmt: str, efft_fmt: str, domain: str, prov: str, deal: int) -> str:
    return f"""
  SELECT try_strptime(concat_ws(' ', (string_split(trim(f[1]), ' '))[1], (string_split(trim(f[1]), ' '))[2]), '{log_fmt}') AS log_time,
    {_s(2)} AS bip_code, {_s(4)} AS trans_id, {_s(5)} AS biz_type, {_s(6)} AS opr_code, {_s(7)} AS user_name,
    {_s(8)} AS sp_biz_code, {_s(9)} AS user_status,
    nullif({_s(11)}, '') AS p_raw, nullif({_s(12)}, '') AS o_raw, nullif({_s(13)}, '') AS e_raw, '{efft_fmt}' AS e_fmt,
    {_s(15)} AS rsp_desc, {domain} AS orig_domain, nullif({prov}, '') AS prov_raw, nullif({_s(deal)}, '') AS deal_raw
  FROM judged WHERE reason IS NULL AND feed = '{feed}' AND {_s(2)} IN ({codes})"""


LOAD_PROVISIONING_DAY = f"""WITH {SPLIT_CTES},
raw_prov AS ({_layout('cboss', "'BIP2B147', 'BIP2B262'", '%Y/%m/%d %H:%M:%S', '%Y%m%d%H%M%S', _s(17), _s(20), 21)}
  UNION ALL {_layout('cboss_do', "'BIP3B022'", '%Y-%m-%d %H:%M:%S', '%Y%m%d %H%M%S', "'BOSS'", "NULL", 20)}
),
typed AS (
  SELECT *, try_strptime(p_raw, '%Y%m%d%H%M%S') AS process_time, try_strptime(o_raw, '%Y%m%d%H%M%S') AS opr_time,
         CASE WHEN e_fmt = '%Y%m%d %H%M%S' THEN try_strptime(e_raw, '%Y%m%d %H%M%S') ELSE try_strptime(e_raw, '%Y%m%d%H%M%S') END AS efft_time, TRY_CAST(prov_raw AS INTEGER) AS home_prov,
         TRY_CAST(deal_raw AS DECIMAL(20, 3)) AS deal_time
  FROM raw_prov
)
SELECT CAST(log_time AS DATE) AS odate, log_time, bip_code, trans_id, biz_type, opr_code, user_name, sp_biz_code,
       user_status, process_time, opr_time, efft_time, rsp_desc, orig_domain, home_prov, deal_time
FROM typed
WHERE log_time IS NOT NULL AND (p_raw IS NULL OR process_time IS NOT NULL) AND (o_raw IS NULL OR opr_time IS NOT NULL)
  AND (e_raw IS NULL OR efft_time IS NOT NULL) AND (prov_raw IS NULL OR home_prov IS NOT NULL)
  AND (deal_raw IS NULL OR deal_time IS NOT NULL)"""

PROVISIONING_OUTCOMES_DAY = f"""WITH p AS ({LOAD_PROVISIONING_DAY})
SELECT odate, bip_code, opr_code, user_status, count(*) AS transactions, count(DISTINCT user_name) AS accounts,
       count(deal_time) AS timed_transactions, avg(CAST(deal_time AS DOUBLE)) AS mean_deal_time,
       CAST(max(deal_time) AS DOUBLE) AS max_deal_time
FROM p GROUP BY ALL"""
