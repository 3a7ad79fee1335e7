"""User-agent classification into eight client attributes, as column expressions.

App agents of the two video apps follow fixed positional rules; everything else
goes through an ordered table of browser, OS and device rules that callers may
replace. All of it is JVM-side expressions, so classification runs on every
executor with no shuffle and no Python.

Rules are detected with plain substring tests; a rule's capture pattern runs
only for the rule that matched, and the app splits only for app agents.

Attributes, in the order they are joined for ``ua_id``:
catalog, browser, browser_version, os, os_version, device, brand, model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.ids import joined_record, stable_id
from tessera.functions.text import _col, part, split_keep_inner

AGENT_FIELDS = ["catalog", "browser", "browser_version", "os", "os_version", "device", "brand", "model"]

# First tokens that select the app branches (case-sensitive).
YOUKU_APPS = ["Youku", "Tudou"]
IQIYI_APPS = ["QYPlayer", "Cupid"]

_V3 = r"(\d+)(?:\.(\d+))?(?:\.(\d+))?"

# General browser rules: (family, substrings that must all occur, version pattern with
# groups major, minor, patch). First match wins; no match gives the family "Other".
# Substrings starting with "~" are matched against the lower-cased agent.
BROWSER_RULES = [
    ("WeChat", ("MicroMessenger/",), "MicroMessenger/" + _V3),
    ("UC Browser", ("UCBrowser/",), "UCBrowser/" + _V3),
    ("QQ Browser", ("QQBrowser/",), "QQBrowser/" + _V3),
    ("Edge", ("Edge/",), "Edge/" + _V3),
    ("Edge", ("Edg/",), "Edg/" + _V3),
    ("Opera", ("OPR/",), "OPR/" + _V3),
    ("Opera", ("Opera",), "Opera[/ ]" + _V3),
    ("Samsung Internet", ("SamsungBrowser/",), "SamsungBrowser/" + _V3),
    ("Chrome Mobile iOS", ("CriOS/",), "CriOS/" + _V3),
    ("Firefox iOS", ("FxiOS/",), "FxiOS/" + _V3),
    ("Firefox", ("Firefox/",), "Firefox/" + _V3),
    ("Chrome Mobile", ("Chrome/", " Mobile"), "Chrome/" + _V3),
    ("Chrome", ("Chrome/",), "Chrome/" + _V3),
    ("IE", ("MSIE ",), r"MSIE (\d+)(?:\.(\d+))?()"),
    ("IE", ("Trident/", "rv:"), r"rv:(\d+)(?:\.(\d+))?()"),
    ("Mobile Safari", ("Version/", "Mobile", "Safari/"), "Version/" + _V3),
    ("Safari", ("Version/", "Safari/"), "Version/" + _V3),
    ("Mobile Safari UI/WKWebView", ("iPhone", "AppleWebKit/", " Mobile/"), "()()()"),
    ("Mobile Safari UI/WKWebView", ("iPad", "AppleWebKit/", " Mobile/"), "()()()"),
    ("Android", ("Android ", "AppleWebKit"), "Android " + _V3),
    ("Spider", ("~bot",), "()()()"),
    ("Spider", ("~spider",), "()()()"),
    ("Spider", ("~crawl",), "()()()"),
]

OS_RULES = [
    ("Windows Phone", ("Windows Phone",), r"Windows Phone(?: OS)? (\d+)(?:\.(\d+))?()"),
    ("Windows", ("Windows NT ",), r"Windows NT (\d+)(?:\.(\d+))?()"),
    ("iOS", ("iPhone OS ",), r"iPhone OS (\d+)(?:_(\d+))?(?:_(\d+))?"),
    ("iOS", ("CPU OS ",), r"CPU OS (\d+)(?:_(\d+))?(?:_(\d+))?"),
    ("iOS", ("iPad", " OS "), r" OS (\d+)(?:[_.](\d+))?(?:[_.](\d+))?"),
    ("Mac OS X", ("Mac OS X",), r"Mac OS X (\d+)(?:[_.](\d+))?(?:[_.](\d+))?"),
    ("Android", ("Android",), r"Android[ /;]*(\d+)?(?:\.(\d+))?(?:\.(\d+))?"),
    ("Ubuntu", ("Ubuntu",), r"Ubuntu(?:/(\d+))?(?:\.(\d+))?()"),
    ("Linux", ("Linux",), "()()()"),
]

# Device rules: (device, brand, model, substrings, pattern); a value "$1" takes group 1 of the pattern.
DEVICE_RULES = [
    ("Spider", "Spider", "Desktop", ("~bot",), ""),
    ("Spider", "Spider", "Desktop", ("~spider",), ""),
    ("iPad", "Apple", "iPad", ("iPad",), ""),
    ("iPhone", "Apple", "iPhone", ("iPhone",), ""),
    ("iPod", "Apple", "iPod", ("iPod",), ""),
    ("$1", "Generic_Android", "$1", ("Android", " Build/"), r"; ([^;)]+?) Build/"),
    ("Generic Smartphone", "Generic", "Smartphone", ("Android", "Mobile"), ""),
    ("Generic Tablet", "Generic", "Tablet", ("Android",), ""),
]


def _detect(agent: Column, lower: Column, needles) -> Column:
    cond = None
    for n in needles:
        c = lower.contains(n[1:]) if n.startswith("~") else agent.contains(n)
        cond = c if cond is None else cond & c
    return cond


def rule_index(agent: Column, rules, needles_at: int, lower: Column | None = None) -> Column:
    """0-based index of the first rule whose substrings all occur, -1 when none does."""
    lower = F.lower(agent) if lower is None else lower
    expr = None
    for i, rule in enumerate(rules):
        cond = _detect(agent, lower, rule[needles_at])
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(-1))


def _lit_array(values) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _at(values, idx: Column) -> Column:
    """values[idx] from a literal array; NULL for idx -1 or NULL."""
    return F.when(idx >= 0, F.element_at(_lit_array(values), idx + 1))


def _version_from(agent: str, pattern: str) -> Column:
    """major.minor.patch from the capture groups of a per-row pattern column, blank parts left out."""
    groups = [F.nullif(F.expr(f"regexp_extract({agent}, {pattern}, {i})"), F.lit("")) for i in (1, 2, 3)]
    return F.when(F.col(pattern).isNotNull(), F.coalesce(F.concat_ws(".", *groups), F.lit("")))


def _general_stages() -> list[tuple[str, Column]]:
    """Per-row rule values: family names and capture patterns picked by rule index."""
    bi, oi, di = F.col("_bi"), F.col("_oi"), F.col("_di")
    dev_pattern = [r[4] or None for r in DEVICE_RULES]
    return [
        ("_bpat", _at([r[2] for r in BROWSER_RULES], bi)),
        ("_opat", _at([r[2] for r in OS_RULES], oi)),
        ("_dpat", _at(dev_pattern, di)),
        ("_dcap", F.when(F.col("_dpat").isNotNull(), F.expr("regexp_extract(_agent, _dpat, 1)"))),
    ]


def _pick_device(values, di: Column, capture: Column, default: str) -> Column:
    v = _at(values, di)
    return F.coalesce(F.when(v == "$1", capture).otherwise(v), F.lit(default))


def general_agent() -> Column:
    """Attributes from the general rule tables, read from the staged rule columns."""
    bi, oi, di = F.col("_bi"), F.col("_oi"), F.col("_di")
    cap = F.col("_dcap")
    return F.struct(
        F.when(bi < 0, F.lit("Other")).otherwise(F.lit("Normal")).alias("catalog"),
        F.coalesce(_at([r[0] for r in BROWSER_RULES], bi), F.lit("Other")).alias("browser"),
        F.coalesce(_version_from("_agent", "_bpat"), F.lit("")).alias("browser_version"),
        F.coalesce(_at([r[0] for r in OS_RULES], oi), F.lit("Other")).alias("os"),
        F.coalesce(_version_from("_agent", "_opat"), F.lit("")).alias("os_version"),
        _pick_device([r[0] for r in DEVICE_RULES], di, cap, "Other").alias("device"),
        _pick_device([r[1] for r in DEVICE_RULES], di, cap, "").alias("brand"),
        _pick_device([r[2] for r in DEVICE_RULES], di, cap, "").alias("model"),
    )


def _record(*values) -> Column:
    return F.struct(*[(F.lit(v) if isinstance(v, str) else v).alias(n) for v, n in zip(values, AGENT_FIELDS)])


def first_token(agent: Column) -> Column:
    """What stands before the first character outside ``A-Za-z0-9_-``, which may be nothing.

    NULL for an agent of such characters only: a split that drops trailing empty parts leaves no token.
    """
    token = F.regexp_extract(agent, r"\A[A-Za-z0-9_-]*", 0)
    return F.when((agent == "") | agent.rlike("[A-Za-z0-9_-]"), token)


def _stages(agent: Column) -> list[tuple[str, Column]]:
    """Named intermediate columns, each depending only on earlier ones."""
    first = F.col("_first")
    youku = first.isin(*YOUKU_APPS)
    general = first.isNotNull() & ~first.isin(*YOUKU_APPS, *IQIYI_APPS)
    return [
        ("_first", first_token(agent)),
        ("_tokens", F.when(youku, split_keep_inner(agent, "[^A-Za-z0-9_-]"))),
        ("_semi", F.when(youku, split_keep_inner(agent, ";"))),
        ("_wide", F.when(youku, split_keep_inner(agent, "[; /]"))),
        ("_slash", F.when(first.isin(*IQIYI_APPS), split_keep_inner(agent, "[;/]"))),
        ("_lower", F.when(general, F.lower(agent))),
        ("_bi", F.when(general, rule_index(agent, BROWSER_RULES, 1, F.col("_lower")))),
        ("_oi", F.when(general, rule_index(agent, OS_RULES, 1, F.col("_lower")))),
        ("_di", F.when(general, rule_index(agent, DEVICE_RULES, 3, F.col("_lower")))),
    ]


def _assemble(agent: Column) -> Column:
    first = F.col("_first")
    tokens, semi, wide, slash = F.col("_tokens"), F.col("_semi"), F.col("_wide"), F.col("_slash")
    n_semi, n_slash = F.size(semi), F.size(slash)
    app_model = F.when(F.length(part(semi, 4)) < 50, F.coalesce(part(tokens, 4), F.lit(""))).otherwise(F.lit(""))
    youku = (
        F.when(n_semi == 5, _record("Youku", part(semi, 0), part(semi, 1), part(semi, 2), part(semi, 3),
                                    part(semi, 4), "", app_model))
        .when((n_semi == 4) & (F.size(wide) == 6),
              _record("Youku", part(wide, 0), part(wide, 2), part(wide, 4), part(wide, 5), "Other", "", ""))
        .otherwise(_record("Youku_Other", agent, "", "Other", "", "Other", "", ""))
    )
    iqiyi = (
        F.when(n_slash == 2, _record("iQiyi", part(slash, 0), part(slash, 1), "Other", "", "Other", "", ""))
        .when(n_slash == 3, _record("iQiyi", part(slash, 0), part(slash, 2), part(slash, 1), "", "Other", "", ""))
        .otherwise(_record("iQiyi_Other", agent, "", "Other", "", "Other", "", ""))
    )
    null_record = F.struct(*[F.lit(None).cast("string").alias(n) for n in AGENT_FIELDS])
    return (
        F.when(first.isNull(), null_record)
        .when(first.isin(*YOUKU_APPS), youku)
        .when(first.isin(*IQIYI_APPS), iqiyi)
        .otherwise(general_agent())
    )


def with_agent_attributes(df: DataFrame, agent: Column | str, out: str = "a") -> DataFrame:
    """Add struct column ``out`` with the eight attributes of ``agent``.

    The first token, the app splits and the rule lookups are separate
    projections, so each is computed once per row and only where it is needed.
    """
    staged = df.withColumn("_agent", _col(agent))
    stages = _stages(F.col("_agent")) + _general_stages()
    for name, expr in stages:
        staged = staged.withColumn(name, expr)
    return staged.withColumn(out, _assemble(F.col("_agent"))).drop("_agent", *[n for n, _ in stages])


def ua_id(attrs: Column) -> Column:
    """Stable id of a parsed agent record: its eight attributes joined by tabs."""
    return stable_id(joined_record([attrs[n] for n in AGENT_FIELDS]))
