"""Semi-supervised document quality classification by co-training (Blum and Mitchell, 1998).

One classifier uses only text content and the other only page metadata and layout. In each round,
both score all unlabelled documents, and each one's confident predictions become pseudo-labels for
the other. The two calibrated predictions are then blended.

Both are least-squares classifiers, so training needs only the Gram matrices of their features.
These are aggregated on the executors, so all labels and pseudo-labels are used without collecting
documents to the driver.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm.quality_views import VIEW_DIMENSIONS, to_feature_matrix, views
from tickertone.llm.rows import bounded_sample, pack_columns, unpack_columns
from tickertone.operators.keyed import lookup_join
from tickertone.session import materialize

_TEACHER_VIEW = {"content": "page", "page": "content"}
_UNLABELLED = -1

# Maps (view, label) to the Gram matrix, X.T @ X, of the examples' features.
Moments = dict[tuple[str, int], np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier: `weights` map each view to calibrated log odds, and `blend` combines them.

    `pseudo_labels` records how many pseudo-labels each view received from the other in each round.
    """

    weights: dict[str, np.ndarray]
    blend: np.ndarray
    pseudo_labels: tuple[dict[str, int], ...] = ()

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add `content_score`, `page_score`, the blended `quality_score` and `keep` to `docs`.

        Scores are probabilities of good quality, and `keep` is `quality_score >= threshold`. Null
        text and text without words score 0. Existing columns with these names are overwritten. Each
        row is scored independently on its full text, regardless of its id.
        """
        weights, blend = self.weights, self.blend

        @F.arrow_udf("array<double>")
        def predict_proba(view_structs: pa.Array) -> pa.Array:
            logits = _log_odds(pa.RecordBatch.from_struct_array(view_structs), weights)
            scores = np.zeros((len(view_structs), 3))
            has_words = (
                view_structs.field("content").is_valid().to_numpy(zero_copy_only=False)
            )
            scores[has_words] = _sigmoid(
                np.column_stack([logits, logits @ blend[:-1] + blend[-1]])
            )
            return pa.array(scores.tolist(), pa.list_(pa.float64()))

        content_score, page_score, quality_score = (
            F.col("scores")[i] for i in range(3)
        )
        return unpack_columns(
            pack_columns(docs, scores=predict_proba(views(docs))),
            content_score=content_score,
            page_score=page_score,
            quality_score=quality_score,
            keep=quality_score >= threshold,
        )


@dataclass(frozen=True)
class CoTraining:
    """A co-training estimator that pseudo-labels predictions with probability >= `confidence`.

    The total weight of a class's pseudo-labels is capped at `pseudo_weight` times that of its true
    labels. One in `calibration_folds` labels is held out to calibrate and blend the classifiers,
    using a sample of at most `max_calibration_rows` held-out rows.
    """

    rounds: int = 3
    confidence: float = 0.95
    pseudo_weight: float = 0.5
    ridge: float = 0.1
    calibration_folds: int = 3
    max_calibration_rows: int = 50_000

    def fit(self, docs: DataFrame, labels: DataFrame) -> QualityModel:
        """Fit a model on `docs`, given `labels` with a `quality` of 0 or 1 for some `doc_id`s.

        Null, invalid and conflicting labels are ignored, as are texts without words. Documents are
        not deduplicated. Unless both classes have examples, the model scores every text with words
        as 0.5 and therefore keeps it.
        """
        valid_labels = labels.where(
            F.col("doc_id").isNotNull() & F.col("quality").cast("int").isin(0, 1)
        )
        consensus_label = F.when(
            F.min("quality") == F.max("quality"), F.min("quality").cast("int")
        )
        features = docs.select("doc_id", views(docs).alias("views")).select(
            "doc_id", "views.*"
        )
        examples = lookup_join(
            features,
            valid_labels.groupBy("doc_id").agg(consensus_label.alias("label")),
            ["doc_id"],
        )
        examples = materialize(examples).dropna(subset="content")
        labelled = examples.dropna(subset="label")
        unlabelled = examples.where(F.isnull("label"))
        training, calibration = self._split(labelled)
        if calibration is None:
            return QualityModel(
                {view: np.zeros(dim + 1) for view, dim in VIEW_DIMENSIONS.items()},
                np.zeros(3),
            )

        labelled_moments = _compute_moments(
            training,
            lambda batch: dict.fromkeys(VIEW_DIMENSIONS, batch["label"].to_numpy()),
        )
        weights = self._classifiers(labelled_moments, {}, calibration)
        pseudo_label_counts = []
        for _ in range(self.rounds):
            pseudo_moments = _compute_moments(unlabelled, self._exchange(weights))
            weights = self._classifiers(labelled_moments, pseudo_moments, calibration)
            pseudo_label_counts.append(
                {
                    view: _count_examples(pseudo_moments, view)
                    for view in VIEW_DIMENSIONS
                }
            )
        blend = _fit_logistic_regression(
            _log_odds(calibration, weights), calibration["label"].to_numpy()
        )
        return QualityModel(weights, blend, tuple(pseudo_label_counts))

    def _split(self, labelled: DataFrame) -> tuple[DataFrame, pa.RecordBatch | None]:
        """Split into training and calibration sets. The latter is None if a class is missing.

        If there are too few labels for both sets to contain both classes, both use all the rows.
        """
        is_holdout = F.pmod(F.xxhash64("doc_id"), F.lit(self.calibration_folds)) == 0
        label_splits = labelled.select("label", is_holdout).distinct().collect()
        if len({label for label, _ in label_splits}) < 2:
            return labelled, None
        training = calibration = labelled
        if len(label_splits) == 4:
            training = labelled.where(~is_holdout)
            calibration = labelled.where(is_holdout)
        sample = bounded_sample(
            calibration, F.hash("doc_id"), self.max_calibration_rows
        )
        return training, sample.toArrow().combine_chunks().to_batches()[0]

    def _exchange(self, weights: dict[str, np.ndarray]) -> Callable:
        """Return a function that pseudo-labels each view with the other's confident predictions."""
        min_logit = math.log(self.confidence / (1 - self.confidence))

        def assign_pseudo_labels(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
            logits = _log_odds(batch, weights).T
            predictions = np.where(np.abs(logits) >= min_logit, logits > 0, _UNLABELLED)
            predictions_by_view = dict(zip(VIEW_DIMENSIONS, predictions, strict=True))
            return {
                view: predictions_by_view[teacher]
                for view, teacher in _TEACHER_VIEW.items()
            }

        return assign_pseudo_labels

    def _classifiers(
        self,
        labelled_moments: Moments,
        pseudo_moments: Moments,
        calibration: pa.RecordBatch,
    ) -> dict[str, np.ndarray]:
        """Fit a ridge classifier for each view and scale it to output calibrated log odds."""
        weights = {}
        for view, dim in VIEW_DIMENSIONS.items():
            neg_gram, pos_gram = (
                self._pooled(
                    labelled_moments[view, label], pseudo_moments.get((view, label))
                )
                for label in (0, 1)
            )
            # The last feature is the constant 1, so the last Gram row holds the feature sums.
            coef = np.linalg.solve(
                neg_gram + pos_gram + self.ridge * np.eye(dim + 1),
                (pos_gram - neg_gram)[-1],
            )
            margins = to_feature_matrix(calibration[view], view) @ coef
            slope, intercept = _fit_logistic_regression(
                margins[:, None], calibration["label"].to_numpy()
            )
            weights[view] = slope * coef + np.append(np.zeros(dim), intercept)
        return weights

    def _pooled(
        self, labelled_gram: np.ndarray, pseudo_gram: np.ndarray | None
    ) -> np.ndarray:
        if pseudo_gram is None:
            return labelled_gram
        return (
            labelled_gram
            + min(self.pseudo_weight * labelled_gram[-1, -1] / pseudo_gram[-1, -1], 1.0)
            * pseudo_gram
        )


def _count_examples(moments: Moments, view: str) -> int:
    return round(
        sum(
            gram[-1, -1]
            for (view_name, _), gram in moments.items()
            if view_name == view
        )
    )


def _compute_moments(
    df: DataFrame, label_fn: Callable[[pa.RecordBatch], dict]
) -> Moments:
    """Aggregate the Gram matrices of `df` by view and label, with labels assigned by `label_fn`."""

    def aggregate_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = defaultdict(float)
        for batch in record_batches:
            for view, labels in label_fn(batch).items():
                features = to_feature_matrix(batch[view], view)
                for label in set(labels.tolist()) - {_UNLABELLED}:
                    examples = features[labels == label]
                    partial_sums[view, label] += examples.T @ examples
        for (view, label), gram in partial_sums.items():
            upper_triangle = gram[np.triu_indices(len(gram))]
            yield pa.record_batch(
                {"view": [view], "label": [label], "sums": [upper_triangle]}
            )

    totals = (
        df.mapInArrow(
            aggregate_partition, "view string, label long, sums array<double>"
        )
        .select("view", "label", F.posexplode("sums"))
        .groupBy("view", "label", "pos")
        .agg(F.sum("col").alias("sum"))
        .toArrow()
        .sort_by("pos")
    )
    moments = {}
    for (view, label), entries in totals.to_pandas().groupby(["view", "label"]):
        gram = moments[view, label] = np.zeros(
            (VIEW_DIMENSIONS[view] + 1, VIEW_DIMENSIONS[view] + 1)
        )
        upper_idx = np.triu_indices(len(gram))
        gram[upper_idx] = gram.T[upper_idx] = entries["sum"]
    return moments


def _log_odds(batch: pa.RecordBatch, weights: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            to_feature_matrix(batch[view], view) @ weights[view]
            for view in VIEW_DIMENSIONS
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression by Newton's method and return the coefficients, intercept last.

    Labels are smoothed as in Platt scaling, which keeps the fit finite on separable data.
    """
    n_pos = labels.sum()
    n_neg = len(labels) - labels.sum()
    targets = np.where(labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    features = np.column_stack([features, np.ones(len(features))])

    def log_loss(candidate_coef: np.ndarray) -> float:
        logits = features @ candidate_coef
        return np.sum(np.logaddexp(0, logits) - targets * logits)

    coef = np.zeros(features.shape[1])
    for _ in range(25):
        probabilities = _sigmoid(features @ coef)
        hessian = (features.T * probabilities * (1 - probabilities)) @ features
        step = np.linalg.lstsq(hessian, features.T @ (targets - probabilities))[0]
        coef = min(
            (coef + step / 4**n_backtracks for n_backtracks in range(4)), key=log_loss
        )
    return coef
