"""Keyword rules and log snippets on small hand-built rows.

All failure texts and log lines here are made up for the tests.
"""

from pyspark.sql import functions as F

from runlens.functions.text import classify_error, error_tags, log_snippet


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_categories_first_match_and_case(spark):
    cases = {
        "Job TIMED OUT after 1h": "timeout",
        "ImportError: no module named x": "missing_library",
        "npm ERR! code E404": "node_package",
        "Connection refused by host": "network",
        "HTTP 403 Forbidden": "permission",
        "container was OOMKilled": "memory",
        "not enough room": "memory",
        "No space left on device": "disk",
        "unit TEST suite FAILED": "test_failure",
        "test passed": "unknown",
        "SyntaxError: syntax error near x": "code",
        "docker pull failed": "docker",
        "429 Too Many Requests": "rate_limit",
        "SQL state 08001": "database",
        "script_failure": "unknown",
        None: "unknown",
        "network test failed: timed out": "timeout",
    }
    rows = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r["v"]: r["c"] for r in rows.select("v", classify_error("v").alias("c")).collect()}
    assert got == cases


def test_tags_are_multi_label_in_order(spark):
    assert _one(spark, error_tags, "Connection timed out; test failed") == ["timeout", "network", "test_failure"]
    assert _one(spark, error_tags, None) == []
    assert _one(spark, error_tags, "permission denied") == ["permission"]


def _log(lines):
    return "\n".join(lines)


def test_snippet_blank_and_short(spark):
    assert _one(spark, log_snippet, " \n\t\n ") is None
    assert _one(spark, log_snippet, None) is None
    short = _log([f"line {i}" for i in range(10)])
    assert _one(spark, log_snippet, short) == short


def test_snippet_error_line_with_context(spark):
    lines = [f"step {i}" for i in range(30)]
    lines[20] = "ERROR: boom"
    assert _one(spark, log_snippet, _log(lines)) == _log(lines[15:])


def test_snippet_ignores_line_zero_and_old_lines(spark):
    lines = ["FATAL at start"] + [f"ok {i} " + "x" * 40 for i in range(11)]
    # Only line 0 has an error word: the tail is used instead.
    assert _one(spark, log_snippet, _log(lines)) == _log(lines)
    long = [f"ok {i} " + "y" * 10 for i in range(300)]
    long[99] = "ERROR far back"          # index n - 201: outside the searched lines
    long[101] = "ERROR inside the window"  # index n - 199: searched
    assert _one(spark, log_snippet, _log(long)).startswith(long[96])


def test_snippet_tail_rules(spark):
    lines = [""] * 5 + ["ab"] * 10
    assert _one(spark, log_snippet, _log(lines)) is None  # 29 characters remain, under 50
    tail = [""] * 3 + [f"line number {i} of the tail" for i in range(120)]
    got = _one(spark, log_snippet, _log(tail))
    assert got.split("\n")[0] == "line number 20 of the tail"
    huge = [f"all good {i} " + "z" * 100 for i in range(40)]
    cut = _one(spark, log_snippet, _log(huge))
    assert cut.endswith("\n... (truncated)") and len(cut) == 2000 + len("\n... (truncated)")


def test_snippet_reads_a_log_as_one_text(spark):
    # Made-up logs: an error in the first line, just outside and just inside the searched lines, and none.
    quiet = [f"step {i} went through" for i in range(300)]
    logs = [["an error"] + quiet[:50], quiet[:100] + ["fatal"] + quiet[:199], quiet[:100] + ["fatal"] + quiet[:198], [" "] * 99 + quiet[:1]]
    rows = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in enumerate(logs)], "id int, log string")
    found = rows.select("id", log_snippet("log").alias("snippet"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "lambda" not in plan and "split(" not in plan  # arrays of lines were built anew for each use
    got = [r.snippet for r in found.orderBy("id").collect()]
    want = ["\n".join(logs[0]), "\n".join(logs[1][-100:]), "\n".join(logs[2][95:]), None]
    cut = lambda text: text if text is None or len(text) <= 2000 else text[:2000] + "\n... (truncated)"
    assert got == [cut(text) for text in want]
