"""Column helpers: each takes and returns Spark ``Column`` expressions, so they run inside whole-stage code
generation with no Python in the executors."""

from tablecraft.functions.text import (
    blank_to_null,
    composite_key,
    lower_with_sentinels,
    normalized,
    splice_key,
    upper_with_sentinels,
)
