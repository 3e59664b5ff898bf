"""Match user-supplied regular expressions against descriptions of any length.

Java's regex engine recurses on each repetition of a group, so `(.|\\n)*` overflows the stack on
long input and would fail the job. Such patterns are routed to non-recursive engines; all others
run in the JVM.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit

from tenderflow.functions.text import KEYWORD_FLAGS

# Matches a quantifier on a group or on an escape that implies alternation. Valid in Java and Python.
REPEATED_GROUP_PATTERN = r"(?:\)|\\[RX])\s*[*+{]"


def matches_keyword_nonrecursive(text: Column, keyword: Column) -> Column:
    """Return whether each row's keyword matches its text, ignoring case; false for null text.

    RE2 is preferred because it runs in linear time. Python's `re` handles what RE2 lacks:
    backreferences, lookarounds and Unicode-aware classes such as `\\w`. A pattern that neither
    engine can compile matches nothing.
    """

    def search_re2(texts: pa.Array, pattern: str) -> np.ndarray:
        return np.asarray(pc.match_substring_regex(texts, pattern, ignore_case=True))

    def search_python(texts: pa.Array, pattern: str) -> list[bool]:
        return list(
            map(bool, map(re.compile(pattern, re.IGNORECASE).search, texts.to_pylist()))
        )

    def search(texts: pa.Array, pattern: str) -> np.ndarray | list[bool] | bool:
        needs_unicode = re.search(r"\\[wWbBsSdD]", pattern)
        for engine in (
            (search_python, search_re2)
            if needs_unicode
            else (search_re2, search_python)
        ):
            try:
                return engine(texts, pattern)
            except (pa.ArrowInvalid, re.error):
                continue
        return False

    @arrow_udf("boolean")
    def regex_match_udf(texts: pa.Array, patterns: pa.Array) -> pa.Array:
        matches = np.zeros(len(texts), bool)
        for pattern in patterns.unique().drop_null():
            indices = pc.indices_nonzero(
                pc.and_(pc.equal(patterns, pattern), texts.is_valid())
            )
            matches[indices] = search(texts.take(indices), pattern.as_py())
        return pa.array(matches)

    return regex_match_udf(text, keyword)


def matches_keyword(text: Column, keyword: str) -> Column:
    """Whether a valid regular expression occurs in a text; case is ignored, accents are not."""
    if re.search(REPEATED_GROUP_PATTERN, keyword):
        return matches_keyword_nonrecursive(text, lit(keyword))
    return text.rlike(KEYWORD_FLAGS + keyword)
