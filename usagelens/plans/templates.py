"""What logged query texts say: their templates, as the list of queries to test on a new platform, and the functions they call.

A text is read left to right as quoted and plain parts. The patterns never step
back inside a part, so texts of many kilobytes are read in one pass, and all of
it stays in Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import PlanConfig
from ..operators.access import in_window
from ..sources.readers import distinct_by_query_id

# A doubled quote doesn't end quoted text, and text without an end runs to the end.
_SINGLE = r"'(?:[^']++|'')*+(?:'|$)"
_DOUBLE = r'"(?:[^"]++|"")*+(?:"|$)'
_PARTS = rf"""({_SINGLE}|{_DOUBLE}|[^'"]++)"""
_VALUES = rf"""({_DOUBLE}|[^"]++)"""
_NUMBER = r"(?<![\p{L}0-9_$.])[0-9]+(?:\.[0-9]+)?(?![\p{L}0-9_$.])"
_SPACE = r"[ \t\r\n]+"
# A list of values counts as one, however long it is.
_VALUE_LIST = r"\?[?, ]*\?"

_SPACES = r"[ \t\r\n]*+"
_COMMENT = r"(?:--[^\n]*+|/\*[\s\S]*?(?:\*/|\z))"
_WORD = r"[\p{L}_][\p{L}0-9_$]*+"
_CALL = rf"(?<![\p{{L}}0-9_$.])({_WORD}(?:\.{_WORD})*+)(?={_SPACES}(?:{_COMMENT}{_SPACES})*+\()"
# Quoted text and comments are read over, so that nothing in them is taken for a call.
_CALLS = rf"{_SINGLE}|{_DOUBLE}|{_COMMENT}|{_CALL}"

# Words of the language that can stand before a bracket.
NO_FUNCTIONS = (
    "ALL", "AND", "ANY", "AS", "BETWEEN", "BY", "ELSE", "EXCEPT", "EXISTS", "FROM", "GROUP", "HAVING", "IN", "INTERSECT", "JOIN",
    "LIKE", "NOT", "ON", "OR", "OVER", "SELECT", "THEN", "UNION", "USING", "VALUES", "WHEN", "WHERE",
)


def template(text: Column) -> Column:
    """``text`` in upper case with one space between words, and ``?`` for numbers, quoted text and lists of them.

    Double-quoted names stay as written. A null text gives null.
    """
    parts = F.regexp_extract_all(text, F.lit(_PARTS), F.lit(1))

    def plain(part: Column, at: Column) -> Column:
        words = F.regexp_replace(F.upper(F.regexp_replace(part, _NUMBER, "?")), _SPACE, " ")
        words = F.when(at == 0, F.ltrim(words)).otherwise(words)
        return F.when(at == F.size(parts) - 1, F.rtrim(words)).otherwise(words)

    def shortened(part: Column, at: Column) -> Column:
        return F.when(part.startswith("'"), F.lit("?")).when(part.startswith('"'), part).otherwise(plain(part, at))

    valued = F.array_join(F.transform(parts, shortened), "")
    lists = F.transform(
        F.regexp_extract_all(valued, F.lit(_VALUES), F.lit(1)),
        lambda part: F.when(part.startswith('"'), part).otherwise(F.regexp_replace(part, _VALUE_LIST, "?")),
    )
    return F.array_join(lists, "")


def successful_selects(query_log: DataFrame, cfg: PlanConfig) -> DataFrame:
    """The SELECT queries of the window that succeeded and have a text, once each."""
    wanted = query_log.where(
        (F.col("query_type") == "SELECT") & (F.col("execution_status") == "SUCCESS") & F.col("query_text").isNotNull()
        & in_window(F.col("start_time"), cfg.as_of, cfg.days)
    )
    return distinct_by_query_id(wanted.select("query_id", "user_name", "start_time", "total_elapsed_time", "query_text"))


def query_templates(query_log: DataFrame, cfg: PlanConfig = PlanConfig()) -> DataFrame:
    """Successful SELECT queries of the window by template, with their number, users, run time and last run."""
    queries = successful_selects(query_log, cfg)
    per_user = queries.groupBy(template(F.col("query_text")).alias("template"), "user_name").agg(
        F.count(F.lit(1)).alias("queries"), F.sum("total_elapsed_time").alias("elapsed"), F.max("start_time").alias("last")
    )
    return per_user.groupBy("template").agg(
        F.sum("queries").alias("queries"), F.count("user_name").alias("users"),
        F.sum("elapsed").alias("total_elapsed_ms"), F.max("last").alias("last_run_at"),
    )


def called_functions(text: Column) -> Column:
    """The distinct upper-cased names that ``text`` calls as functions: each stands before an opening bracket."""
    names = F.transform(F.regexp_extract_all(text, F.lit(_CALLS), F.lit(1)), F.upper)
    return F.array_distinct(F.filter(names, lambda name: ~name.isin("", *NO_FUNCTIONS)))


def sql_functions_used(query_log: DataFrame, cfg: PlanConfig = PlanConfig()) -> DataFrame:
    """Functions that successful SELECT queries of the window call, with their queries, users and last run."""
    calls = successful_selects(query_log, cfg).select("user_name", "start_time", F.explode(called_functions(F.col("query_text"))).alias("function_name"))
    per_user = calls.groupBy("function_name", "user_name").agg(F.count(F.lit(1)).alias("queries"), F.max("start_time").alias("last"))
    return per_user.groupBy("function_name").agg(
        F.sum("queries").alias("queries"), F.count("user_name").alias("users"), F.max("last").alias("last_run_at")
    )
