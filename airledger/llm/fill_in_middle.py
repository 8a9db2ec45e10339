"""Fill-in-the-middle examples (Bavarian et al., "Efficient training of language models to fill in the middle", 2022).

Each text is split at two random points and its middle is moved to the end. Sentinel tokens make this reversible:

    psm   <P>prefix<S>suffix<M>middle        spm   <S>suffix<P>prefix<M>middle        plain   unchanged text

Split points fall between units, such as code points or lines. The ``regex`` library captures every repetition of a
group, so one full match of ``(unit)*`` yields all unit end offsets, which give the unit count and both split points.
"""

from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.frames import append_fields, text_or_empty

# Unit patterns. A custom pattern must also match non-empty text at any position and have no capturing groups.
CODE_POINTS = r"(?s:.)"
GRAPHEMES = r"\X"
WORDS = r"\S++\s*+|\s++"
LINES = r"[^\n]*+\n|[^\n]++"

# A match uses about 100 bytes of memory per unit, so longer texts are matched one window at a time.
WINDOW_CHARS = 1 << 20

_SPLIT_POINTS_TYPE = pa.struct(
    [("n", pa.int64()), ("first", pa.int32()), ("second", pa.int32())]
)


class SentinelTokens(NamedTuple):
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def check(self) -> None:
        """Raise ``ValueError`` if sentinels can overlap, which would make their positions in the output ambiguous."""
        for (index, token), (other_index, other_token) in product(
            enumerate(self), repeat=2
        ):
            overlaps = any(
                other_token.startswith(token[offset:])
                for offset in range(1, len(token))
            )
            if overlaps or (index != other_index and token in other_token):
                raise ValueError(
                    f"The markers {token!r} and {other_token!r} can overlap"
                )


DEFAULT_SENTINELS = SentinelTokens()


def unit_end_offsets(
    units_regex: "regex.Pattern", text: str, window_chars: int = WINDOW_CHARS
) -> list[int] | np.ndarray:
    """Return the end offset of each unit matched by a ``(unit)*`` pattern."""
    offset_chunks, start = [], 0
    while True:
        if not (match := units_regex.fullmatch(text, start, start + window_chars)):
            raise ValueError(f"The text isn't made of {units_regex.pattern}")
        ends = match.ends(1)
        if start + window_chars >= len(text):
            return (
                np.concatenate([*offset_chunks, ends], dtype=np.int32)
                if offset_chunks
                else ends
            )
        # The window boundary may have truncated the last unit, so start the next window at that unit.
        if len(ends) > 1:
            offset_chunks.append(np.array(ends[:-1], np.int32))
            start = ends[-2]
        else:
            window_chars *= 2


def fill_in_middle(
    docs: DataFrame,
    unit_pattern: str = CODE_POINTS,
    percent: int = 90,
    spm_percent: int = 20,
    seed: int = 1,
    markers: SentinelTokens = DEFAULT_SENTINELS,
) -> DataFrame:
    """Add ``n`` (unit count), ``form``, ``output``, ``prefix_chars`` and ``middle_chars`` for each full document.

    ``percent`` of the texts are transformed, and ``spm_percent`` of those put the suffix first. All randomness derives
    from the SHA-256 of ``<seed>:<doc_id>``, so results are deterministic, duplicate rows get identical output, and a
    new seed gives a new epoch. A null id or text is treated as an empty string.

    Texts that are empty or contain a sentinel stay ``plain``, with null lengths. The split points may coincide, which
    leaves the middle empty. Input columns pass through unless they share a name with one of the five output columns,
    and empty input produces empty output. No shuffle is required.
    """
    markers.check()
    units_regex = regex.compile(f"({unit_pattern})*")

    @F.arrow_udf("struct<n: bigint, first: int, second: int>")
    def find_split_points(texts: pa.Array, draws: pa.Array) -> pa.Array:
        def find_row_splits(text: str, row_draws: list[int]) -> tuple[int, int, int]:
            ends = unit_end_offsets(units_regex, text)
            unit_counts = sorted(draw % (len(ends) + 1) for draw in row_draws)
            return len(ends), *(
                int(ends[count - 1]) if count else 0 for count in unit_counts
            )

        return pa.array(
            [
                find_row_splits(text.as_py(), row_draws)
                for text, row_draws in zip(texts, draws.to_pylist(), strict=True)
            ],
            _SPLIT_POINTS_TYPE,
        )

    text = F.make_valid_utf8(text_or_empty())
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    draws = [
        F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    ]
    is_plain = (text == "") | (draws[2] % 100 >= percent)
    for marker in markers:
        is_plain |= text.contains(marker)
    form = (
        F.when(is_plain, "plain")
        .when(draws[3] % 100 < spm_percent, "spm")
        .otherwise("psm")
    )
    # Store the split points temporarily in the output column ``n`` to avoid name collisions with input columns.
    docs_with_splits = docs.withColumns(
        {"n": find_split_points(text, F.array(*draws[:2])), "form": form}
    )
    return append_fields(
        docs_with_splits, _build_fim_output(text, F.col("form"), F.col("n"), markers)
    )


def _build_fim_output(
    text: Column, form: Column, split_points: Column, markers: SentinelTokens
) -> Column:
    middle_chars = split_points["second"] - split_points["first"]
    prefix = F.concat(F.lit(markers.prefix), F.left(text, split_points["first"]))
    middle = F.concat(
        F.lit(markers.middle), F.substr(text, split_points["first"] + 1, middle_chars)
    )
    suffix = F.concat(F.lit(markers.suffix), F.substr(text, split_points["second"] + 1))
    fim_text = F.when(form == "psm", F.concat(prefix, suffix, middle)).otherwise(
        F.concat(suffix, prefix, middle)
    )
    return F.struct(
        split_points["n"].alias("n"),
        F.when(form != "plain", split_points["first"].cast("long")).alias(
            "prefix_chars"
        ),
        F.when(form != "plain", middle_chars.cast("long")).alias("middle_chars"),
        F.when(form != "plain", fim_text).otherwise(text).alias("output"),
    )


def restore_text(
    output: Column, form: Column, markers: SentinelTokens = DEFAULT_SENTINELS
) -> Column:
    """Reconstruct the original text from a fill-in-the-middle ``output`` and its ``form``."""
    context = F.substring_index(output, markers.middle, 1)
    prefix = F.substring_index(
        F.substring_index(context, markers.prefix, -1), markers.suffix, 1
    )
    suffix = F.substring_index(
        F.substring_index(context, markers.suffix, -1), markers.prefix, 1
    )
    middle = F.substring_index(output, markers.middle, -1)
    return F.when(form == "plain", output).otherwise(F.concat(prefix, middle, suffix))
