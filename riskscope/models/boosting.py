"""Gradient-boosted trees, trained with MLlib or loaded from tables, and scored in Spark SQL."""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from typing import ClassVar, Self

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope.functions import sql_text
from riskscope.functions.outcomes import sigmoid
from riskscope.functions.values import constant_array
from riskscope.models.encoder import VECTOR_COLUMN, Encoder
from riskscope.schema import LABEL, SCORE
from riskscope.settings import DEFAULTS, Settings
from riskscope.sources import storage
from riskscope.sources.local import collect_bounded


@dataclass(frozen=True)
class Node:
    """A leaf with a log-odds ``value``, or a split routing slot values <= ``split_value`` left.

    ``cover`` is the number of training rows that reached the node.
    """

    cover: int
    value: float = 0.0
    slot: int | None = None
    split_value: float = 0.0
    left: "Node | None" = None
    right: "Node | None" = None

    @classmethod
    def from_document(cls, document: Mapping) -> Self:
        """Deserialise a tree from nested mappings."""
        sides = [side for side in ("left", "right") if document[side]]
        children = {side: cls.from_document(document[side]) for side in sides}
        return cls(**{**document, **children})

    def tested_slots(self) -> Iterator[int]:
        """Yield the slot of every split in this subtree."""
        if self.slot is not None:
            yield self.slot
            yield from self.left.tested_slots()
            yield from self.right.tested_slots()

    def splits(self) -> Iterator[tuple[int, float]]:
        """Yield the slot and threshold of every split in this subtree."""
        if self.slot is not None:
            yield self.slot, self.split_value
            yield from self.left.splits()
            yield from self.right.splits()

    def to_sql(self) -> str:
        """Build a SQL expression for the value of the leaf a row reaches in this subtree."""
        if self.slot is None:
            return sql_text.number(self.value)
        goes_left = f"_slot_{self.slot} <= {sql_text.number(self.split_value)}"
        return f"if({goes_left}, {self.left.to_sql()}, {self.right.to_sql()})"


@dataclass(frozen=True)
class BoostedTrees:
    """Tree ensemble whose leaf values sum to a row's log-odds."""

    family: ClassVar[str] = "boosting"

    encoder: Encoder
    trees: tuple[Node, ...]

    @classmethod
    def from_table(
        cls, nodes_df: DataFrame, encoder: Encoder, settings: Settings = DEFAULTS
    ) -> Self:
        """Load a ``saved_trees`` table, which has one row per node."""
        rows = collect_bounded(
            nodes_df, settings.max_tree_nodes, "tree nodes; see max_tree_nodes"
        )
        rows_by_id = {(row.tree_no, row.node_no): row for row in rows}

        def build_node(tree_no: int, node_no: int) -> Node:
            row = rows_by_id[tree_no, node_no]
            if row.left_no < 0:
                return Node(row.cover, row.leaf_value)
            left = build_node(tree_no, row.left_no)
            right = build_node(tree_no, row.right_no)
            return Node(row.cover, 0.0, row.slot, row.split_value, left, right)

        return cls(
            encoder,
            tuple(build_node(n, 0) for n in sorted({row.tree_no for row in rows})),
        )

    @classmethod
    def fit(cls, train_df: DataFrame, encoder: Encoder, settings: Settings) -> Self:
        """Train gradient-boosted trees on log loss, without row or feature subsampling."""
        estimator = GBTClassifier(
            featuresCol=VECTOR_COLUMN,
            labelCol=LABEL,
            maxIter=settings.boosting_trees,
            maxDepth=settings.boosting_depth,
            maxBins=settings.tree_bins,
            stepSize=settings.learning_rate,
            seed=settings.seed,
        )
        return cls.from_mllib(
            train_df.sparkSession, estimator.fit(train_df), encoder, settings
        )

    @classmethod
    def from_mllib(
        cls,
        spark: SparkSession,
        model: GBTClassificationModel,
        encoder: Encoder,
        settings: Settings = DEFAULTS,
    ) -> Self:
        """Convert an MLlib model trained on the encoder's feature vectors.

        MLlib's margin is half the log-odds, so leaf values are doubled. The model is saved and read
        back because only the saved format exposes each node's cover.
        """
        weight = F.get(constant_array(model.treeWeights, "double"), F.col("treeID"))
        with storage.scratch_folder(spark, "mllib-trees") as folder:
            model.save(folder)
            model_df = spark.read.parquet(storage.join(folder, "data"))
            nodes_df = model_df.select(
                "treeID", "nodeData.*", weight.alias("weight")
            ).selectExpr(
                "treeID AS tree_no",
                "id AS node_no",
                "leftChild AS left_no",
                "rightChild AS right_no",
                "split.featureIndex AS slot",
                "get(split.leftCategoriesOrThreshold, 0) AS split_value",
                "rawCount AS cover",
                "2 * weight * prediction AS leaf_value",
            )
            return cls.from_table(nodes_df, encoder, settings)

    @cached_property
    def tested_slots(self) -> list[int]:
        """Slots used by at least one split, in ascending order."""
        return sorted({slot for tree in self.trees for slot in tree.tested_slots()})

    def with_log_odds(self, df: DataFrame) -> DataFrame:
        """Add ``log_odds`` and ``predicted_probability``, without a shuffle or a Python worker."""
        encoded_df = self.encoder.with_slot_values(df, self.tested_slots)
        # Keep the most-used slot in the slot projection instead of letting it be inlined in a tree.
        usage_counts = Counter(
            f"_slot_{slot}" for tree in self.trees for slot in tree.tested_slots()
        )
        for name, _ in usage_counts.most_common(1):
            encoded_df = encoded_df.withColumn(
                name, F.expr(sql_text.without_whole_stage_codegen(name))
            )
        log_odds_df = encoded_df.select(
            *df.columns, F.expr(f"{_tree_sum_sql(self.trees)} AS log_odds")
        )
        return log_odds_df.withColumn(SCORE, sigmoid(F.col("log_odds")))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_probability``."""
        return self.with_log_odds(df).drop("log_odds")

    def dump(self, spark: SparkSession, folder: str) -> dict:
        """Serialise the model to a JSON-compatible dict."""
        return {
            "slots": self.encoder.to_document(),
            "trees": [asdict(tree) for tree in self.trees],
        }

    @classmethod
    def restore(cls, spark: SparkSession, folder: str, document: dict) -> Self:
        """Load a model serialised by :meth:`dump`."""
        trees = tuple(map(Node.from_document, document["trees"]))
        return cls(Encoder.from_document(document["slots"]), trees)


def _tree_sum_sql(trees: Sequence[Node]) -> str:
    """Build a SQL expression that sums a row's leaf values across all trees."""
    terms = [tree.to_sql() for tree in trees]
    last_term = sql_text.without_whole_stage_codegen(sql_text.total(terms[-1:]))
    return f"{sql_text.total(terms[:-1])} + {last_term}"
