"""Deduplicate logged conversations by prefix and render them for training.

A service that logs the full history with every request stores one snapshot of a conversation per exchange, each a
prefix of the next. Training on all of those snapshots would overrepresent the early turns.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.operators.ordered import OrderedGroups
from staylens.runtime import materialize, releasing_shuffles

UNKNOWN_ROLE = "unknown"
_PREFIX_HASH_COLUMNS = ["prefix_high", "prefix_low"]


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as ``before_role``, the role, ``after_role``, the text and ``after_text``."""

    before_role: str
    after_role: str
    after_text: str


CHATML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>\n")


def format_chats(
    turns: DataFrame, template: ChatTemplate = CHATML, turns_per_part: int = 10_000
) -> DataFrame:
    """Deduplicate conversations with :func:`drop_prefix_conversations`, then :func:`render` them."""
    return render(
        drop_prefix_conversations(turns), template, turns_per_part=turns_per_part
    )


def drop_prefix_conversations(turns: DataFrame) -> DataFrame:
    """Drop conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) that are a prefix of another.

    Conversations are compared by their ordered roles and texts, regardless of turn numbers; exact duplicates keep the
    smallest id. The result has ``conv_id``, a 1-based ``position``, ``role`` and ``text``.

    Null text becomes empty, a null role becomes 'unknown', and a null turn sorts first. Duplicate rows are removed, and
    ties on turn number are broken by role and then by the MD5 of the text. Texts and conversations are never truncated.
    Rows with a null ``conv_id`` are dropped, other columns are ignored, and empty input returns an empty result.
    """
    cleaned = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", "role", "text"
    )
    cleaned = cleaned.fillna({"role": UNKNOWN_ROLE, "text": ""}).withColumn(
        "text_digest", F.md5("text")
    )
    order_cols = ["turn", "role", "text_digest"]
    # The prefix hash is a running sum of per-turn hashes, each including the turn's position. Unlike a chained hash, a
    # sum can be carried across partitions when a conversation is too long for one task.
    turn_hashes = {
        name: F.xxhash64(F.lit(name), "position", "role", "text_digest").cast(
            "decimal(28, 0)"
        )
        for name in _PREFIX_HASH_COLUMNS
    }
    with releasing_shuffles(turns.sparkSession):
        ordered = OrderedGroups.of(
            materialize(cleaned.dropDuplicates(["conv_id", *order_cols])),
            ["conv_id"],
            order_cols,
        )
        hashed = materialize(
            ordered.with_row_number("position").with_running_sum(**turn_hashes).rows
        )

    conv_hashes = hashed.groupBy("conv_id").agg(
        *(F.max_by(name, "position").alias(name) for name in _PREFIX_HASH_COLUMNS)
    )
    deduplicated = conv_hashes.groupBy(*_PREFIX_HASH_COLUMNS).agg(
        F.min("conv_id").alias("conv_id")
    )
    proper_prefixes = hashed.filter("position > 1").select(
        *(
            (F.col(name) - turn_hash).alias(name)
            for name, turn_hash in turn_hashes.items()
        )
    )
    maximal_ids = materialize(
        deduplicated.join(
            proper_prefixes.distinct(), _PREFIX_HASH_COLUMNS, "left_anti"
        ).select("conv_id")
    )
    return hashed.join(maximal_ids, "conv_id", "left_semi").select(
        "conv_id", "position", "role", "text"
    )


def render(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    trained_role: str = "assistant",
    turns_per_part: int = 10_000,
) -> DataFrame:
    """Render :func:`drop_prefix_conversations` output as one ``text`` and ``n_turns`` per ``conv_id`` and ``part``.

    Each conversation is a single row with part 0, unless it exceeds ``turns_per_part`` turns and is split into several
    parts. ``loss_spans`` are 0-based, half-open character ranges covering each ``trained_role`` message and its
    end-of-turn marker. Texts are not escaped, so use the spans rather than the markers to identify the speaker.
    """
    header = F.concat(F.lit(template.before_role), "role", F.lit(template.after_role))
    rendered = turns.select(
        "conv_id",
        F.expr(f"(position - 1) div {turns_per_part}").alias("part"),
        "position",
        F.when(F.col("role") == trained_role, F.length(header)).alias("unscored"),
        F.concat(header, "text", F.lit(template.after_text)).alias("text"),
    )
    # Repartition explicitly, or Spark would reuse an upstream partitioning by conversation and put all parts in one task.
    with_offsets = rendered.repartition("conv_id", "part").withColumn(
        "stop",
        F.sum(F.length("text")).over(
            Window.partitionBy("conv_id", "part").orderBy("position")
        ),
    )
    loss_span = F.expr(
        "if(unscored IS NULL, NULL, named_struct('start', stop - length(text) + unscored, 'stop', stop))"
    )
    return with_offsets.groupBy("conv_id", "part").agg(
        F.count("*").alias("n_turns"),
        F.concat_ws(
            "", F.sort_array(F.collect_list(F.struct("position", "text")))["text"]
        ).alias("text"),
        F.sort_array(F.collect_list(loss_span)).alias("loss_spans"),
    )
