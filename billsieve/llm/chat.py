"""Format chat logs as training text, dropping conversations that are prefixes of longer ones.

Chat services often log a snapshot of the full history on every turn. A rolling hash over the turns assigns a
128-bit key to each conversation prefix. A conversation whose final key matches an intermediate key of another is
such a snapshot, and an anti-join removes it before rendering. Only built-in Spark functions are used.

Conversations are processed in chunks with a bounded number of turns, so no conversation has to fit in one task.
The chunk size does not affect the results.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billsieve.functions.sql import literal, aliased_columns, union_by_name
from billsieve.operators.skew import (
    broadcast_if_small,
    restrict,
    with_running_totals,
    adaptive_skew_join,
)

TURNS_PER_CHUNK = 1024

# Tie-breaking order for turns with the same turn number.
_SPEAKERS = "array('system', 'user', 'assistant')"
_TURN_ORDER = ("turn", "speaker", "digest")
_CHUNK_WINDOW = f"PARTITION BY conv_id, part ORDER BY {', '.join(_TURN_ORDER)}"
_RUNNING_WINDOW = f"OVER ({_CHUNK_WINDOW} ROWS UNBOUNDED PRECEDING)"
_HASH_HALVES = ("high", "low")


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as `start`, role, `after_role`, text, `end`, `after_turn`. Defaults to ChatML."""

    start: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"

    def defused(self, column: str) -> str:
        """Return SQL that escapes the turn markers in `column` by inserting a space, to prevent turn injection."""
        for marker in (self.start, self.end):
            if len(marker.strip()) > 1:
                column = f"replace({column}, {literal(marker)}, {literal(f'{marker[0]} {marker[1:]}')})"
        return column

    @property
    def head(self) -> str:
        """SQL expression for the header that precedes a turn's text."""
        return f"concat({literal(self.start)}, {self.defused('role')}, {literal(self.after_role)})"

    @property
    def rendered(self) -> str:
        """SQL expression for a fully rendered turn."""
        return f"concat({self.head}, {self.defused('text')}, {literal(self.end + self.after_turn)})"


CHATML = ChatTemplate()


def _with_sort_keys(turns: DataFrame) -> DataFrame:
    """Add the columns used to sort and compare turns: `speaker` (role order) and `digest` (hash of role and text)."""
    digest = "unhex(md5(concat(length(role), ':', role, text)))"
    return turns.select(
        "*",
        *aliased_columns(speaker=f"array_position({_SPEAKERS}, role)", digest=digest),
    )


def _deduplicate_turns(chunks: DataFrame) -> DataFrame:
    """Drop duplicate turns. Unlike `distinct`, this shares its shuffle and sort with downstream window functions."""
    is_first = aliased_columns(
        is_first=f"row_number() OVER ({_CHUNK_WINDOW}) = rank() OVER ({_CHUNK_WINDOW})"
    )
    return chunks.select("*", *is_first).filter("is_first").drop("is_first")


def _assign_chunks(
    turns: DataFrame, part_turns: int, template: ChatTemplate = CHATML
) -> DataFrame:
    """Add each turn's chunk index (`part`) and, for multi-chunk conversations, its rendered end offset (`stop`)."""
    filled_cols = aliased_columns(
        role="coalesce(role, 'unknown')", text="coalesce(text, '')"
    )
    turns = turns.filter("conv_id IS NOT NULL").select("conv_id", "turn", *filled_cols)
    long_ids = broadcast_if_small(
        turns.groupBy("conv_id")
        .count()
        .filter(F.col("count") > part_turns)
        .select("conv_id")
    )
    if long_ids.isEmpty():
        return turns.selectExpr("*", "0 AS part", "bigint(NULL) AS stop")
    long_df = _with_sort_keys(restrict(turns, long_ids).distinct())
    totals_df = with_running_totals(
        long_df,
        ["conv_id"],
        _TURN_ORDER,
        place="1",
        stop=f"length({template.rendered})",
    )
    short_df = adaptive_skew_join(turns, long_ids, ["conv_id"], "left_anti").selectExpr(
        "*", "0 AS part"
    )
    return union_by_name(
        short_df,
        totals_df.selectExpr(
            *turns.columns, f"int((place - 1) div {part_turns}) AS part", "stop"
        ),
    )


def _compute_rolling_hashes(chunks: DataFrame, part_turns: int) -> DataFrame:
    """Return each turn's position in the conversation (`place`) and both halves of its per-chunk rolling hash."""
    digests = _deduplicate_turns(
        _with_sort_keys(chunks).select("conv_id", "part", *_TURN_ORDER)
    )
    numbered_df = digests.select(
        "*",
        *aliased_columns(
            place=f"bigint(part) * {part_turns} + row_number() OVER ({_CHUNK_WINDOW})"
        ),
    )
    hash_exprs = {
        half: f"bit_xor(xxhash64('{half}', place, digest)) {_RUNNING_WINDOW}"
        for half in _HASH_HALVES
    }
    return numbered_df.select(
        "conv_id", "part", "place", *aliased_columns(**hash_exprs)
    )


def _summarize_chunks(hashes: DataFrame) -> DataFrame:
    """Return each chunk's last row, with the combined hash of earlier chunks and the conversation length (`turns`)."""
    last_row_aggs = aliased_columns(
        place="max(place)", **{half: f"max_by({half}, place)" for half in _HASH_HALVES}
    )
    cumulative_window = "OVER (PARTITION BY conv_id ORDER BY part)"
    prior_hash_exprs = {
        f"earlier_{half}": f"bit_xor({half}) {cumulative_window} ^ {half}"
        for half in _HASH_HALVES
    }
    chunk_ends = hashes.groupBy("conv_id", "part").agg(*last_row_aggs)
    return chunk_ends.select(
        "*",
        *aliased_columns(
            **prior_hash_exprs, turns="max(place) OVER (PARTITION BY conv_id)"
        ),
    )


def _drop_prefix_conversations(chunks: DataFrame, part_turns: int) -> DataFrame:
    # No need to persist: all three consumers of the hashes reuse the same shuffle of digests.
    hashes = _compute_rolling_hashes(chunks, part_turns)
    chunk_ends = _summarize_chunks(hashes)
    prefix_key = aliased_columns(
        prefix="struct(high ^ earlier_high, low ^ earlier_low)"
    )
    summary_aggs = aliased_columns(
        conv_id="min(conv_id)", n_turns="max(turns)", n_copies="count(*)"
    )
    conversations = (
        chunk_ends.filter("place = turns").groupBy(*prefix_key).agg(*summary_aggs)
    )
    proper_prefixes = hashes.join(
        chunk_ends.drop("place", *_HASH_HALVES), ["conv_id", "part"]
    ).filter("place < turns")
    return conversations.join(
        proper_prefixes.select(*prefix_key).distinct(), "prefix", "left_anti"
    ).drop("prefix")


def find_maximal_conversations(
    turns: DataFrame, part_turns: int = TURNS_PER_CHUNK
) -> DataFrame:
    """Return `conv_id`, `n_turns` and `n_copies` for each distinct conversation that is not a prefix of another.

    `turns` must have `conv_id`, `turn`, `role` and `text`; other columns are ignored. Conversations are compared by
    their sequence of roles and texts, regardless of turn numbering. Identical conversations are counted in `n_copies`
    and keep the smallest `conv_id`. Duplicate rows count once, and rows with a null `conv_id` are dropped. A null
    role becomes 'unknown' and null text becomes an empty string. Null turn numbers sort first, and ties are broken
    by role (system, user, assistant) and then by hash.
    """
    return _drop_prefix_conversations(_assign_chunks(turns, part_turns), part_turns)


def format_conversations(
    turns: DataFrame, template: ChatTemplate = CHATML, part_turns: int = TURNS_PER_CHUNK
) -> DataFrame:
    """Render the result of `find_maximal_conversations` as one row per turn, with `conv_id`, `n_turns` and `n_copies`.

    Concatenating `text` in order of `place` (1-based) gives the full conversation, and `start` is the turn's offset
    in code points. For turns by the trained role, `loss_start` and `loss_end` give the span of the content and end
    marker within the conversation. Long turns are rendered in full, and empty input gives empty output.
    """
    chunks = _assign_chunks(turns, part_turns, template)
    chunk_indices = aliased_columns(
        part=f"explode(sequence(0, int((n_turns - 1) div {part_turns})))"
    )
    maximal_df = _drop_prefix_conversations(chunks, part_turns).select(
        "*", *chunk_indices
    )
    position_cols = aliased_columns(
        place=f"bigint(part) * {part_turns} + row_number() OVER ({_CHUNK_WINDOW})",
        until=f"nvl(stop, sum(length(written)) {_RUNNING_WINDOW})",
    )
    is_trained_role = f"role = {literal(template.trained_role)}"
    output_cols = aliased_columns(
        start="until - length(written)",
        text="written",
        loss_start=f"IF({is_trained_role}, until - length(written) + length({template.head}), NULL)",
        loss_end=f"IF({is_trained_role}, until - {len(template.after_turn)}, NULL)",
    )
    return (
        _deduplicate_turns(
            _with_sort_keys(chunks.join(maximal_df, ["conv_id", "part"]))
        )
        .select("*", *aliased_columns(written=template.rendered))
        .select("*", *position_cols)
        .select("conv_id", "n_turns", "n_copies", "place", *output_cols)
    )
