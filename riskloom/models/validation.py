"""Cross-validation in which all folds and candidates share each pass over the data.

Blocks contain ``features``, a zero-based ``label`` and ``folds``, the row's fold index in each
repeat (-1 for test rows). Rows marked ``synthetic`` are never evaluated and are excluded from
training whenever either parent row is held out; ``neighbour_folds`` has the second parent's folds.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from riskloom.operators.ranking import running_totals
from riskloom.runtime.blocks import Block, RowBlocks

TEST_FOLD = -1


@dataclass(frozen=True)
class Folds:
    """Indexes the splits: one per repeat and fold, then a final refit evaluated on the test set."""

    count: int
    repeats: int = 1

    @property
    def refit(self) -> int:
        return self.count * self.repeats

    @property
    def splits(self) -> range:
        return range(self.refit + 1)

    def training(self, block: Block, split: int) -> np.ndarray:
        """Return the split's training mask, or per-row counts for a ``collapsed`` block."""
        if "training" in block:
            return block["training"][split]
        parent_folds = [
            block[name] for name in ("folds", "neighbour_folds") if name in block
        ]
        held_out = np.any(
            [self._left_out(folds, split) for folds in parent_folds], axis=0
        )
        return (block["folds"][:, 0] != TEST_FOLD) & ~held_out

    def evaluated(self, block: Block, split: int) -> np.ndarray:
        """Return the split's evaluation mask, or per-row counts for a ``collapsed`` block."""
        if "evaluated" in block:
            return block["evaluated"][split]
        return self._left_out(block["folds"], split) & ~block.get(
            "synthetic", np.False_
        )

    def collapsed(self, block: Block) -> Block:
        """Deduplicate rows by features and label, keeping their counts for every split."""
        table = np.column_stack([block["features"], block["label"]])
        distinct, inverse_idx = np.unique(table, axis=0, return_inverse=True)
        counts = {
            name: np.array(
                [np.bincount(inverse_idx, mask_fn(block, s)) for s in self.splits],
                np.int32,
            )
            for name, mask_fn in (
                ("training", self.training),
                ("evaluated", self.evaluated),
            )
        }
        return {
            "features": distinct[:, :-1],
            "label": distinct[:, -1].astype(np.int64),
            **counts,
        }

    def _left_out(self, folds: np.ndarray, split: int) -> np.ndarray:
        repeat, fold = (
            (0, TEST_FOLD) if split == self.refit else divmod(split, self.count)
        )
        return folds[:, repeat] == fold


@dataclass
class ValidationResult:
    """A candidate's confusion matrices, indexed by split, actual class and predicted class."""

    confusions: np.ndarray

    @property
    def fold_accuracies(self) -> np.ndarray:
        """Accuracy of each non-empty fold."""
        matrices = self.confusions[:-1][self.confusions[:-1].any(axis=(1, 2))]
        return matrices.trace(axis1=1, axis2=2) / matrices.sum(axis=(1, 2))

    @property
    def accuracy(self) -> float:
        return float(self.fold_accuracies.mean()) if len(self.fold_accuracies) else 0.0

    @property
    def test_accuracy(self) -> float | None:
        test_matrix = self.confusions[-1]
        return (
            float(test_matrix.trace() / test_matrix.sum())
            if test_matrix.any()
            else None
        )


def evaluate(
    blocks: RowBlocks,
    folds: Folds,
    candidates: Mapping[object, Sequence],
    num_classes: int,
) -> dict[object, ValidationResult]:
    """Evaluate all candidates in a single pass. Each candidate has one model per split.

    Models implement ``predict``, or ``predict_block`` if they also need sparse features.
    """
    shape = (len(candidates), len(folds.splits), num_classes, num_classes)

    def compute_confusion_matrices(block: Block) -> np.ndarray:
        counts = np.zeros(shape, np.int64)
        for split in folds.splits:
            mask = folds.evaluated(block, split)
            x = block["features"][mask]
            actual = block["label"][mask]
            for matrix, models in zip(counts[:, split], candidates.values()):
                if hasattr(model := models[split], "predict_block"):
                    np.add.at(matrix, (actual, model.predict_block(block)[mask]), 1)
                else:
                    np.add.at(matrix, (actual, model.predict(x)), 1)
        return counts

    counts = blocks.summarise(
        compute_confusion_matrices, empty=np.zeros(shape, np.int64)
    )
    return dict(zip(candidates, map(ValidationResult, counts)))


def mean_fold_auc(
    blocks: RowBlocks, folds: Folds, candidates: Mapping[object, Sequence]
) -> dict[object, float]:
    """Compute each binary classifier's exact ROC AUC from its ``log_odds``, averaged over folds.

    Folds missing either class are skipped; the result is 0 if every fold is skipped.
    """
    model_lists = list(candidates.values())

    def score_partition(partition):
        for block in partition:
            for split in range(folds.refit):
                counts = folds.evaluated(block, split).astype(np.int64)
                mask = counts > 0
                x, label, counts = (
                    block["features"][mask],
                    block["label"][mask],
                    counts[mask],
                )
                yield pa.record_batch(
                    {
                        "candidate": np.arange(len(model_lists)).repeat(len(x)),
                        "split": np.full(len(model_lists) * len(x), split),
                        "score": np.ravel(
                            [models[split].log_odds(x) for models in model_lists]
                        ),
                        "ones": np.tile(counts * label, len(model_lists)),
                        "zeros": np.tile(counts * (1 - label), len(model_lists)),
                    }
                )

    keys = ["candidate", "split"]
    schema = "candidate long, split long, score double, ones long, zeros long"
    sums = [F.sum(name).alias(name) for name in ("ones", "zeros")]
    counts_df = (
        blocks.map_partitions(score_partition, schema)
        .groupBy(*keys, "score")
        .agg(*sums)
    )
    concordant_pairs = "sum(ones * (below - zeros / 2))"
    auc_df = (
        running_totals(counts_df, ["score"], {"below": "zeros"}, keys)
        .groupBy(*keys)
        .agg(
            expr(
                f"try_divide({concordant_pairs}, double(sum(ones)) * sum(zeros)) as auc"
            )
        )
    )
    fold_aucs = sorted(auc_df.filter("auc is not null").collect())
    return {
        name: float(
            np.mean(
                [auc for candidate_id, _, auc in fold_aucs if candidate_id == i] or 0
            )
        )
        for i, name in enumerate(candidates)
    }
