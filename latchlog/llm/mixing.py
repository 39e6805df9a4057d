"""Mix corpus sources according to target weights, with exact word budgets and no Python UDFs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    expr,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    row_number,
    struct,
    when,
    xxhash64,
)

from latchlog.functions.sql import to_aliased_columns
from latchlog.llm.prefix_sums import PrefixSums
from latchlog.llm.tasks import columns_except, text_column
from latchlog.llm.words import SPACE, WORD
from latchlog.operators.joins import lookup

Weights = Mapping[str | None, float] | Sequence[float]


def allocate_word_budgets(
    docs: DataFrame,
    weights: Weights,
    budget_ratio: float = 1.5,
    max_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken`` (the number of words to sample).

    The total budget, ``budget_ratio`` times the corpus word count, is split across sources by
    weight. Each source is capped at ``max_epochs`` times its size, and the excess is redistributed.
    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a list that
    is cycled over the sources in code point order, nulls last.

    A source's budget is its target rounded to whole words. It is filled with as many full epochs
    as fit, then with documents in hash order until it is exhausted, so at most one document per
    source is truncated. The order depends only on the seed, the id and the text.

    Null is treated as a separate source. Null or blank texts have size 0 and contribute nothing.
    Duplicate rows all count. Existing output columns are overwritten.
    """
    sums = PrefixSums(
        docs.select(
            struct("*").alias("row"),
            col("source").cast("string").alias("group"),
            xxhash64(lit(seed), "doc_id", text_column()).alias("key"),
            regexp_count(text_column(), lit(WORD)).cast("long").alias("amount"),
        )
    )
    targets = _targets(
        sums.totals().withColumn("weight", _source_weight(weights)),
        budget_ratio,
        max_epochs,
    )
    budgets = targets.withColumn("budget", F.round("target").cast("long"))
    new_cols = {
        "size": "amount",
        "source_size": "total",
        "target": "target",
        "taken": """if(total = 0, 0, amount * (budget DIV total)
                                     + least(amount, greatest(0, budget % total - before)))""",
    }
    rows = sums.running(lookup(sums.ranges, budgets, ["group"], "inner"))
    return rows.select(
        *columns_except(docs, new_cols, inside="row"), *to_aliased_columns(**new_cols)
    )


def _source_weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and no negative one")
    if not isinstance(weights, Mapping):
        source_index = (
            row_number().over(Window.orderBy(col("group").asc_nulls_last())) - 1
        )
        return lit([float(value) for value in values])[source_index % len(values)]
    cases = (
        when(col("group").eqNullSafe(name), float(w)) for name, w in weights.items()
    )
    return coalesce(*cases, lit(0.0))


def _targets(sources: DataFrame, budget_ratio: float, max_epochs: float) -> DataFrame:
    """Compute (group, total, target) from one row per source using closed-form water-filling.

    Sources saturate in order of cap / weight. Assuming the wrong prefix of sources is saturated
    underestimates the level (words per unit weight), so the maximum over all prefixes is correct.
    """
    order = "ORDER BY try_divide(cap, weight) NULLS LAST, group"
    prefix_cap = f"sum(cap) OVER ({order} ROWS UNBOUNDED PRECEDING) - cap"
    prefix_weight = f"sum(weight) OVER ({order} ROWS UNBOUNDED PRECEDING) - weight"
    level = f"try_divide({budget_ratio}D * sum(total) OVER () - ({prefix_cap}), sum(weight) OVER () - ({prefix_weight}))"
    target = "least(cap, weight * coalesce(max(level) OVER (), 0))"
    return (
        sources.selectExpr("*", f"{max_epochs}D * total AS cap")
        .selectExpr("*", f"if(weight > 0, {level}, NULL) AS level")
        .selectExpr("group", "total", f"{target} AS target")
    )


def build_mixture(allocated: DataFrame) -> DataFrame:
    """Return one row per document for each zero-based ``epoch`` in which it is sampled.

    The document that exhausts a budget is truncated after its last allocated word, and
    ``n_chars`` is updated if present. Repeated documents keep their original id.
    """
    epochs = expr("explode(sequence(0, (taken - 1) DIV size))")
    rows = allocated.filter("taken > 0").withColumn("epoch", epochs)
    remaining_words = expr("taken - epoch * size")
    spaced_words = regexp_extract_all("text", lit(rf"\G{SPACE}*+{WORD}"), 0)
    truncated_text = array_join(
        F.slice(spaced_words, 1, remaining_words.cast("int")), ""
    )
    is_truncated = remaining_words < col("size")
    rows = rows.withColumn(
        "text", when(is_truncated, truncated_text).otherwise(col("text"))
    )
    if "n_chars" not in rows.columns:
        return rows
    return rows.withColumn(
        "n_chars", when(is_truncated, length("text")).otherwise(col("n_chars"))
    )
