"""Account, client, terminal and login-outcome classification rules.

Every rule is a first-match ``when`` chain over native expressions, so the
rules run inside whole-stage code generation.  Thresholds, markers and
message texts are module constants that callers may override.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Portal message texts for login outcomes, with their report column names and
# outcome ids.  Ids 11 uses an ASCII comma; 18, 19 and 22 a full-width one.
# (id, column, detail_info text, extra column, extra value)
OUTCOME_RULES: tuple[tuple[int, str, str, str | None, str | None], ...] = (
    (1, "acname_not_matched", "AC名称不匹配", None, None),
    (2, "obs_failed", "OBS访问失败", None, None),
    (3, "other_obs_failed", "其他错误", "err_type", "OBS_ERROR"),
    (4, "no_subscription", "用户没有订购业务", None, None),
    (5, "wrong_pwd", "用户密码错误", None, None),
    (6, "wrong_status", "用户状态错误", None, None),
    (7, "other_portal_failed", "其他错误", "err_type", "PORTAL_ERROR"),
    (8, "auto_expired", "自动认证已过期(cookie)", None, None),
    (9, "pwd_expired", "动态密码有效期过期", None, None),
    (10, "dup_ip_user", "用户上线且使用同一用户名和IP重复登录", None, None),
    (11, "dup_auth", "用户先上线,然后用另一名字在同一客户机器再认证", None, None),
    (12, "auth_rejected", "认证请求被拒绝", "stype", "PT115"),
    (13, "no_wlan_time", "用户没有可用时长", None, None),
    (14, "card_expired", "用户卡无效", None, None),
    (15, "obs_resp_expired", "读取OBS响应包超时", None, None),
    (16, "ac_bas_resp_expired", "接收AC/BAS响应包超时", None, None),
    (17, "other_failed", "其他错误", "err_type", "AC_ERROR"),
    (18, "auth_bas_err", "请求auth，上线BAS错误", None, None),
    (19, "cha_bas_err", "请求Challenge，上线BAS错误", None, None),
    (20, "cha_rejected", "请求Challenge被拒绝", None, None),
    (21, "cha_connected", "请求Challenge此链接已建立", None, None),
    (22, "auth_blocked", "请求Challenge有一个用户正在认证过程中，请稍后再试", None, None),
    (23, "starbuck_auth_rejected", "认证请求被拒绝", "stype", "PT999"),
    (24, "success_total", "认证成功", None, None),
)

# Report column order of the outcome pivots (differs from the id order).
OUTCOME_COLUMNS: tuple[str, ...] = (
    "acname_not_matched", "obs_failed", "other_obs_failed", "no_subscription",
    "wrong_pwd", "wrong_status", "other_portal_failed", "auto_expired",
    "pwd_expired", "dup_ip_user", "dup_auth", "auth_rejected", "no_wlan_time",
    "card_expired", "obs_resp_expired", "ac_bas_resp_expired", "other_failed",
    "auth_bas_err", "cha_bas_err", "cha_rejected", "cha_connected",
    "auth_blocked", "starbuck_auth_rejected",
)
FAILURE_COLUMNS = OUTCOME_COLUMNS  # the 23 failure classes
OUTCOME_IDS = {rule[1]: rule[0] for rule in OUTCOME_RULES}

MSG_SUCCESS = "认证成功"
MSG_WRONG_PASSWORD = "用户密码错误"
MSG_WRONG_STATUS = "用户状态错误"
MSG_AUTH_REJECTED = "认证请求被拒绝"
MSG_OTHER = "其他错误"
MSG_CHA_CONNECTED = "请求Challenge此链接已建立"
MSG_CHA_REJECTED = "请求Challenge被拒绝"
MSG_CHA_BLOCKED = "请求Challenge有一个用户正在认证过程中，请稍后再试"
MSG_CHA_BAS_ERR = "请求Challenge，上线BAS错误"
MSG_AC_TIMEOUT = "接收AC/BAS响应包超时"
MSG_ACNAME = "AC名称不匹配"
MSG_DUP_IP_USER = "用户上线且使用同一用户名和IP重复登录"
# The auth-stage BAS message as the authentication report spells it; it is not
# one of the portal outcome texts.
MSG_AUTH_BAS_ERR_REPORT = "请求AUTH，上线BAS错误数"
# Label used for "other error" with err_type AC_ERROR in challenge reports.
MSG_NO_ACIP_FOUND = "其他错误(portal根据Acname参数无法找到对应的ACIP)"

LOGIN_ATTEMPT_OP = "webauth_logon"

# Client markers looked for in upper-cased account names (login type 1-4).
CLIENT_MARKERS = ("WEB.PC", "WEB.MOBILE", "CLT.PC", "CLT.MOBILE")
# The normal-outcome report spells the client markers with CTL.
NORMAL_REPORT_CLIENT_MARKERS = ("WEB.PC", "WEB.MOBILE", "CTL.PC", "CTL.MOBILE")


def outcome_condition(rule, detail: Column, err_type: Column, stype: Column) -> Column:
    """Boolean column that is true when a row matches one outcome rule."""
    _, _, text, extra_col, extra_val = rule
    cond = detail == F.lit(text)
    if extra_col == "err_type":
        cond = cond & (err_type == F.lit(extra_val))
    elif extra_col == "stype":
        cond = cond & (stype == F.lit(extra_val))
    return cond


def outcome_conditions(detail: Column | None = None, err_type: Column | None = None,
                       stype: Column | None = None) -> dict[str, Column]:
    """Report column name -> match condition for all 24 outcomes."""
    detail = F.col("detail_info") if detail is None else detail
    err_type = F.col("err_type") if err_type is None else err_type
    stype = F.col("stype") if stype is None else stype
    return {rule[1]: outcome_condition(rule, detail, err_type, stype) for rule in OUTCOME_RULES}


def user_type(name: Column) -> Column:
    """1 public number (11 ASCII digits), 2 campus, 3 corporate, 4 anything else."""
    up = F.upper(name)
    return (F.when(name.rlike(r"^[0-9]{11}\z"), F.lit(1))
            .when(up.contains("EDU."), F.lit(2))
            .when(up.contains("STARBUCKS"), F.lit(3))
            .otherwise(F.lit(4)))


def login_type(name: Column, markers: Sequence[str] = CLIENT_MARKERS) -> Column:
    """Client type from the account realm: first marker found gives 1-4, else 0."""
    up = F.upper(name)
    expr = None
    for code, marker in enumerate(markers, start=1):
        cond = up.contains(marker)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(0))


def session_login_type(user_domain: Column, authen_type: Column) -> Column:
    """Login type of a session record: 1 web, 3 client, 2 and 5 from authen_type, else 1."""
    up = F.upper(user_domain)
    return (F.when(up.contains("WEB"), F.lit(1))
            .when(up.contains("CLT"), F.lit(3))
            .when(authen_type == 2, F.lit(2))
            .when(authen_type == 5, F.lit(5))
            .otherwise(F.lit(1)))


def terminal_type(user_domain: Column, user_agent: Column, pc_agent: str = "UA0047") -> Column:
    """Terminal class: 1 mobile, 2 pc, 3 the pc agent code, 4 no agent, 0 other.

    A null domain or agent makes its test unknown, so it never matches.
    """
    agent_up = F.upper(user_agent)
    return (F.when(user_domain.contains("mobile") & (agent_up != F.lit(pc_agent)), F.lit(1))
            .when(user_domain.contains("pc"), F.lit(2))
            .when(agent_up == F.lit(pc_agent), F.lit(3))
            .when(user_agent.isNull() | (user_agent == F.lit("")), F.lit(4))
            .otherwise(F.lit(0)))


def strip_realm(name: Column) -> Column:
    """Cut the name before its first '@' unless the '@' is the first character."""
    return F.when(F.instr(name, "@") > 1, F.substring_index(name, "@", 1)).otherwise(name)
