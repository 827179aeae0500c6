"""Mix data sources to target weights using hierarchical token budgets.

The budget is allocated top-down over a hierarchy such as domain, language, source. Each node's
allocation is capped at its capacity, and any shortfall is redistributed to its siblings by weight.
Only the shortfall they cannot cover is passed to its ancestors' siblings. Each leaf then samples
its documents epoch by epoch, with a separate seeded order per epoch, until its budget is reached.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lag,
    least,
    lit,
    md5,
    regexp_count,
    sequence,
    sqrt,
    to_json,
    when,
    xxhash64,
)

from moodwire.llm.frames import (
    integer_divide,
    hash_range_index,
    plan_salting_from_counts,
    make_temporary_aliases,
)
from moodwire.operators.joins import Salting, broadcast_if_small
from moodwire.sources.workspace import compute_metric, materialize, staged


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights and token budget for a data mixture.

    ``levels`` lists the hierarchy columns from top to bottom. ``weights`` maps a node path, such as
    ``("web", "en")``, to its weight relative to its siblings. ``"*"`` in a path is a wildcard, the
    first matching path takes precedence, and unmatched nodes use ``default_weight``. The budget is
    ``tokens`` or, if that is None, ``share`` times the corpus token count. Each document is sampled
    at most ``max_epochs`` times.
    """

    levels: tuple[str, ...] = ("domain", "lang", "source")
    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    default_weight: float = 1.0
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.levels or self.max_epochs < 1:
            raise ValueError("a recipe needs at least one level and one epoch")
        if (
            min(
                self.default_weight,
                self.share,
                self.tokens or 0,
                *self.weights.values()
            )
            < 0
        ):
            raise ValueError("weights and budgets cannot be negative")

    def weight_at(self, depth: int) -> Column:
        """Return the weight of the node at the given 1-based depth of the ``path`` column."""
        weight_expr = when(lit(False), 0.0)
        for path, weight in self.weights.items():
            if len(path) == depth:
                matches = lit(True)
                for level, value in enumerate(path):
                    if value != "*":
                        matches &= col("path")[level].eqNullSafe(value)
                weight_expr = weight_expr.when(matches, float(weight))
        return weight_expr.otherwise(float(self.default_weight))


def word_count(text_column: str = "text") -> Column:
    """Count whitespace-separated words to approximate the token count without a tokenizer."""
    return coalesce(regexp_count(text_column, lit(r"\S+")), lit(0)).cast("long")


def allocate_leaf_budgets(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Allocate the budget across (path, tokens) rows, returning (path, budget) in whole tokens.

    Allocations sum to the configured budget or the total leaf capacity, whichever is smaller.
    Leaves at or below a zero-weight node are omitted.
    """
    total_budget = config.tokens
    if total_budget is None:
        total_budget = round(config.share * compute_metric(leaves, F.sum("tokens")))
    depths = range(1, len(config.levels) + 1)
    for depth in depths:
        leaves = leaves.filter(config.weight_at(depth) > 0)
    capacity = (F.sum("tokens") * config.max_epochs).alias("supply")
    budgets = None
    for depth in depths:
        nodes = leaves.groupBy(F.slice("path", 1, depth).alias("path")).agg(capacity)
        nodes = nodes.withColumns(
            {"parent": F.slice("path", 1, depth - 1), "weight": config.weight_at(depth)}
        )
        if budgets is None:
            budgets = _allocate_sibling_budgets(
                nodes.withColumn("budget", lit(total_budget).cast("long"))
            )
        else:
            budgets = _allocate_sibling_budgets(
                nodes.join(budgets.withColumnRenamed("path", "parent"), "parent")
            )
    return budgets


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig,
    token_count: Column | None = None,
    id_column: str = "doc_id",
) -> DataFrame:
    """Sample the mixture, returning one row per document occurrence with its 0-based ``epoch``.

    ``token_count`` is the document size and defaults to the word count of ``text``. A document is
    included if it starts within its leaf's budget, so a leaf exceeds its budget by less than one
    document. Texts are not shuffled unless the hierarchy has too many leaves to broadcast.

    Nulls in a hierarchy column form their own node. Null or negative sizes are treated as 0, and a
    leaf with no tokens produces no rows. Within a leaf, rows with the same ID (including null) are
    all counted and are included or excluded together. Empty input produces empty output. An
    existing ``epoch`` column is replaced.
    """
    doc_size = greatest(
        (word_count() if token_count is None else token_count).cast("long"), lit(0)
    )
    path = array(*(col(level).cast("string") for level in config.levels))
    keys = [md5(to_json(path)).alias("leaf"), xxhash64(id_column).alias("identity")]
    with staged(
        docs.select(*keys, path.alias("path"), doc_size.alias("tokens"))
    ) as doc_sizes:
        leaf_totals = doc_sizes.groupBy("leaf", "path").agg(
            F.sum("tokens").alias("tokens"), count("*").alias("documents")
        )
        with staged(leaf_totals) as leaves, staged(
            _plan_epochs(leaves, config)
        ) as epoch_plans:
            salting = plan_salting_from_counts(leaves, "leaf", "documents")
            cutoffs = _find_sampling_cutoffs(
                _join_epoch_plans(doc_sizes.drop("path"), epoch_plans, salting),
                config.seed,
            )
            plans_with_cutoffs = materialize(epoch_plans.join(cutoffs, "leaf", "left"))
    aliased_columns, restored_columns = make_temporary_aliases(docs, replaced=["epoch"])
    docs_with_plans = _join_epoch_plans(
        docs.select(*keys, *aliased_columns), plans_with_cutoffs, salting
    )
    extra_epoch = when(_sampling_key(config.seed) <= col("last_ticket"), 1).otherwise(0)
    sampled_docs = docs_with_plans.withColumn(
        "uses", col("whole_epochs") + extra_epoch
    ).filter("uses > 0")
    epochs = sequence(lit(0), col("uses") - 1)
    return sampled_docs.withColumn("epoch", explode(epochs)).select(
        *restored_columns, "epoch"
    )


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Split each parent's budget among its children using weighted water-filling.

    Each sibling gets ``min(supply, level * weight)``, with ``level`` chosen to use up the budget.
    Siblings reach capacity in order of ``supply / weight``. Assuming that exactly those before a
    given sibling are at capacity yields a lower bound on the level, and the largest bound is exact.
    """
    sibling_window = Window.partitionBy("parent")
    asc_window = sibling_window.orderBy(col("supply") / col("weight"), "path")
    desc_window = sibling_window.orderBy(
        desc(col("supply") / col("weight")), desc("path")
    )
    remaining_budget = col("budget") - (
        F.sum("supply").over(asc_window) - col("supply")
    )
    allocation = least("supply", F.max("level").over(sibling_window) * col("weight"))
    # Round the running total instead of each allocation so no tokens are lost to rounding.
    rounded_allocation = col("reached") - lag("reached", 1, 0).over(asc_window)
    return (
        nodes.withColumn("level", remaining_budget / F.sum("weight").over(desc_window))
        .withColumn("share", allocation)
        .withColumn("reached", F.round(F.sum("share").over(asc_window)).cast("long"))
        .select("path", least("supply", rounded_allocation).alias("budget"))
    )


def _plan_epochs(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Split each leaf's budget into full epochs and a token remainder for a final partial epoch."""
    leaves_with_budget = leaves.join(
        allocate_leaf_budgets(leaves, config), "path"
    ).filter("budget > 0")
    return leaves_with_budget.select(
        "leaf",
        integer_divide(col("budget"), col("tokens")).cast("int").alias("whole_epochs"),
        (col("budget") % col("tokens")).alias("remainder"),
        ceil(sqrt("documents")).alias("stretches"),
    )


def _join_epoch_plans(
    df: DataFrame, epoch_plans: DataFrame, salting: Salting
) -> DataFrame:
    salted_plans = broadcast_if_small(salting.replicate(epoch_plans))
    return salting.scatter(df, by=["identity"]).join(salted_plans, salting.columns)


def _sampling_key(seed: int) -> Column:
    """Return the seeded hash that orders documents in their leaf's final partial epoch."""
    return xxhash64(lit(seed), "whole_epochs", "identity")


def _find_sampling_cutoffs(docs_with_plans: DataFrame, seed: int) -> DataFrame:
    """Find the sampling key at which each leaf's remaining token budget is exhausted.

    For a leaf with n documents, token counts are aggregated into about sqrt(n) key range buckets,
    so only the bucket containing the cutoff needs to be sorted.
    """
    keyed_docs = docs_with_plans.withColumn("ticket", _sampling_key(seed))
    keyed_docs = keyed_docs.withColumn(
        "stretch", hash_range_index(col("ticket"), col("stretches"))
    )
    cutoff_buckets = _find_cutoff_step(keyed_docs, ["leaf"], "stretch")
    cutoff_bucket_docs = keyed_docs.drop("remainder").join(
        cutoff_buckets, ["leaf", "stretch"]
    )
    cutoffs = _find_cutoff_step(cutoff_bucket_docs, ["leaf", "stretch"], "ticket")
    return cutoffs.select("leaf", col("ticket").alias("last_ticket"))


def _find_cutoff_step(
    df: DataFrame, group_columns: Sequence[str], step_column: str
) -> DataFrame:
    """Find the step in each group where the running token total reaches ``remainder``.

    The returned ``remainder`` is the budget left at the start of that step.
    """
    step_totals = df.groupBy(*group_columns, step_column, "remainder").agg(
        F.sum("tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy(*group_columns).orderBy(step_column)
    ) - col("tokens")
    step_totals = step_totals.withColumn(
        "remainder", col("remainder") - preceding_tokens
    )
    return step_totals.filter(col("remainder").between(1, col("tokens"))).drop("tokens")
