"""Text rules for failure reasons and job logs, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from runlens.functions.columns import col

# Error categories, in priority order (first match wins). Each category lists
# its keyword tests; a test is a tuple of substrings that must all occur in the
# lower-cased reason. "oom" also matches words such as "room".
ERROR_CATEGORY_RULES = (
    ("timeout", (("timeout",), ("timed out",))),
    ("missing_library", (("no module",), ("cannot import",), ("importerror",))),
    ("node_package", (("npm err",), ("yarn error",))),
    ("network", (("connection refused",), ("network",), ("failed to connect",))),
    ("permission", (("permission denied",), ("access denied",), ("403",))),
    ("memory", (("out of memory",), ("oom",))),
    ("disk", (("no space left",), ("disk full",))),
    ("test_failure", (("test", "fail"),)),
    ("code", (("syntax error",), ("compilation",))),
    ("docker", (("docker",),)),
    ("rate_limit", (("rate limit",), ("429",))),
    ("database", (("database",), ("sql",))),
)
UNKNOWN_CATEGORY = "unknown"

# Multi-label error tags, in output order, with the same test format.
ERROR_TAG_RULES = (
    ("timeout", (("timeout",), ("timed out",))),
    ("missing_library", (("no module",), ("cannot import",))),
    ("network", (("connection",), ("network",))),
    ("permission", (("permission",), ("access denied",))),
    ("test_failure", (("test", "fail"),)),
)

# Three remedies per error category, most useful first.
ERROR_REMEDIES = {
    "timeout": (
        "Compare the step durations with those of the last green run to see which one hangs",
        "Let long suites run as parallel shards",
        "Print progress regularly, so that a stuck command shows",
    ),
    "missing_library": (
        "Install from the lock file in a clean container and see whether the import works there",
        "Look for a dependency group that the job's install command leaves out",
        "Check that the interpreter that runs the job is the one the packages went to",
    ),
    "node_package": (
        "Commit the lock file and install with the command that refuses to change it",
        "Compare the engine range in package.json with the runtime of the image",
        "Print the dependency tree of the package named in the log",
    ),
    "network": (
        "Resolve and call the failing host from the same runner",
        "See whether other jobs failed against that host at the same minute",
        "Let a proxy inside the cluster serve what is fetched in every run",
    ),
    "permission": (
        "Find out which identity the job ran under and what it may do",
        "See whether the variable is protected and the branch is not",
        "Renew the token if it worked yesterday",
    ),
    "memory": (
        "Record the peak use of each process to find the one that grows",
        "Start fewer workers than the runner has cores",
        "Stream large inputs and fixtures where the code now loads them whole",
    ),
    "disk": (
        "List the largest folders when the job starts and when it fails",
        "Make the checkout shallow and leave out large files that the job never opens",
        "Give each job a volume that ends with it",
    ),
    "test_failure": (
        "Run the named test alone with the seed from the log",
        "Look at what the commits since the last pass changed under that test",
        "If it passes alone, search for state that an earlier test leaves behind",
    ),
    "code": (
        "Open the first reported line; later messages often follow from it",
        "Build the merge result, as the branch alone may compile",
        "Add the check that failed to the hooks that run before a commit",
    ),
    "docker": (
        "Pull the image by digest on the runner to tell a missing image from a refused login",
        "See whether the daemon runs and the job may use its socket",
        "Build up to the failing layer and open a shell in it",
    ),
    "rate_limit": (
        "Count the calls that one run makes and merge those that repeat",
        "Spread scheduled jobs over the hour",
        "Wait for as long as the response asks before trying again",
    ),
    "database": (
        "Wait for a successful query, not for an open port, before the tests start",
        "Compare the schema version with the one the code expects",
        "Look for sessions of earlier jobs that still hold locks",
    ),
    UNKNOWN_CATEGORY: (
        "Search the log upwards from its end for the first command that returned an error",
        "Turn on tracing of the shell and run the job once more",
        "Add a rule for this message if it comes back",
    ),
}


def _rule_test(text: Column, tests) -> Column:
    cond = None
    for words in tests:
        part = None
        for w in words:
            c = text.contains(w)
            part = c if part is None else part & c
        cond = part if cond is None else cond | part
    return cond


def classify_error(reason: str | Column) -> Column:
    """Category of a failure reason: the first rule whose test passes, else unknown."""
    text = F.lower(col(reason))
    expr = None
    for name, tests in ERROR_CATEGORY_RULES:
        cond = _rule_test(text, tests)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return F.coalesce(expr.otherwise(UNKNOWN_CATEGORY), F.lit(UNKNOWN_CATEGORY))


def error_tags(reason: str | Column) -> Column:
    """Every matching tag, in rule order; empty for no match or a null reason."""
    text = F.lower(col(reason))
    tags = [F.when(F.coalesce(_rule_test(text, tests), F.lit(False)), F.lit(name))
            for name, tests in ERROR_TAG_RULES]
    return F.array_compact(F.array(*tags))


# Words that mark an error line in a job log (compared upper-cased).
LOG_ERROR_WORDS = ("ERROR", "FAIL", "EXCEPTION", "FATAL", "TRACEBACK", "✖", "❌")
SNIPPET_CHARS = 2000
SHORT_LOG_LINES = 10
SEARCH_LINES = 200
CONTEXT_LINES = 5
TAIL_LINES = 100
MIN_TAIL_CHARS = 50
TRUNCATION_MARK = "\n... (truncated)"

# From the last error word to the end of the text.
_LAST_ERROR = "(?s)^.*((?:" + "|".join(LOG_ERROR_WORDS) + ").*)"


def _line_breaks(c: Column) -> Column:
    return F.length(c) - F.length(F.replace(c, F.lit("\n"), F.lit("")))


def _last_lines(c: Column, count: int | Column) -> Column:
    count = F.lit(count) if isinstance(count, int) else count
    return F.call_function("substring_index", c, F.lit("\n"), -count)


def _cut(snippet: Column) -> Column:
    return F.when(F.length(snippet) > SNIPPET_CHARS,
                  F.concat(F.substring(snippet, 1, SNIPPET_CHARS), F.lit(TRUNCATION_MARK))).otherwise(snippet)


def log_snippet(log: str | Column) -> Column:
    """The part of a job log that shows the error, or its tail when no error line is found.

    Lines are split on ``\\n``. Short logs are returned (cut) whole. Otherwise the
    last error line among the final ``SEARCH_LINES`` lines (never line 0) is
    shown with ``CONTEXT_LINES`` lines before it, to the end of the log. Without
    such a line the last ``TAIL_LINES`` lines are shown, minus leading blank
    lines, unless too little text remains.
    """
    text = col(log)
    # The search covers whole texts, not arrays of lines, so that a log is not taken apart for every use.
    from_error = F.regexp_extract(F.upper(_last_lines(text, SEARCH_LINES - 1)), _LAST_ERROR, 1)
    below = _line_breaks(from_error)
    hit = (from_error != "") & (below < _line_breaks(text))
    around = _last_lines(text, below + (1 + CONTEXT_LINES))
    tail = _cut(F.regexp_replace(_last_lines(text, TAIL_LINES), r"(?U)^\s*\n", ""))

    return (F.when(text.isNull() | ~text.rlike(r"(?U)\S"), F.lit(None).cast("string"))
            .when(_line_breaks(text) < SHORT_LOG_LINES, F.substring(text, 1, SNIPPET_CHARS))
            .when(hit, _cut(around))
            .when(tail.rlike(rf"(?Us)\S.{{{MIN_TAIL_CHARS - 2},}}\S"), tail))
