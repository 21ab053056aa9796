"""PII detection and redaction using candidate generators and gradient-boosted trees.

Generators produce overlapping candidate spans (see ``pii_candidates``). The trees score each
candidate on format and context features, Platt scaling converts the score to a probability, and
per-kind thresholds tuned on held-out candidates select the spans. Valid email addresses, IPv4
addresses, card numbers and international phone numbers are base spans, kept regardless of score.

The fitted model compiles to a single SQL expression over the text, so inference needs no shuffle
or Python UDF.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orelens.llm import boosting
from orelens.llm.array_sql import let, prefix_scan
from orelens.llm.pii_candidates import FEATURES, GENERATORS, candidates_sql

_KINDS_SQL = f"array({', '.join(repr(generator.kind) for generator in GENERATORS)})"
_FOLDS = 3


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees with their Platt scaling coefficients and per-kind probability thresholds."""

    trees: Sequence[boosting.Tree]
    slope: float
    intercept: float
    thresholds: Mapping[str, float]


def fit_span_model(
    labelled_df: DataFrame,
    max_candidates: int = 20_000,
    false_negative_cost: float = 2.0,
    num_trees: int = 40,
    depth: int = 4,
) -> SpanModel:
    """Fit a model on ``text`` and its labelled PII ``spans``, each with a ``start`` and ``end``.

    Up to ``max_candidates`` candidates are sampled by hash. A candidate is positive if its
    intersection over union with a labelled span exceeds 0.5. A third of the texts are held out to
    calibrate scores and tune per-kind thresholds, weighting each false negative as
    ``false_negative_cost`` false positives. Null ``spans`` means the text contains no PII.
    """
    intersection = "least(s.end, c.end) - greatest(s.start, c.start)"
    union = "greatest(s.end, c.end) - least(s.start, c.start)"
    candidates = labelled_df.selectExpr(
        "xxhash64(text) AS draw",
        "spans",
        f"explode_outer({candidates_sql('text')}) AS c",
    ).selectExpr(
        "draw",
        "c.start",
        "c.generator",
        "c.features",
        f"coalesce(exists(spans, s -> 2 * ({intersection}) > {union}), false) AS personal",
    )
    sample = (
        candidates.dropna().orderBy("draw", "start", "generator").take(max_candidates)
    )
    if not sample:
        raise ValueError("the labelled texts hold no candidate to learn from")
    text_hashes, _, generator_ids, features, labels = map(np.array, zip(*sample))

    is_held_out = text_hashes % _FOLDS == 0
    trees = boosting.fit_trees(
        features[~is_held_out],
        labels[~is_held_out],
        num_trees,
        depth,
        learning_rate=0.4,
    )
    margins = boosting.predict_margins(trees, features[is_held_out])
    labels, generator_ids = labels[is_held_out], generator_ids[is_held_out]
    slope, intercept = boosting.fit_platt_scaling(margins, labels)
    probabilities = boosting.sigmoid(slope * margins + intercept)
    thresholds = {
        generator.kind: _select_min_cost_threshold(
            probabilities[mask], labels[mask], false_negative_cost
        )
        for generator, mask in zip(
            GENERATORS, generator_ids == np.arange(len(GENERATORS))[:, None]
        )
    }
    return SpanModel(trees, slope, intercept, thresholds)


def find_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Add the PII ``spans`` of ``text``, with ``kind``, ``start``, ``end``, ``base`` and ``score``.

    Offsets are zero-based code point positions, with an exclusive end. Spans are sorted by start,
    then by generator order. Base spans of different kinds may overlap. Any other span is dropped if
    a selected span contains it; for identical ranges, the earlier generator takes precedence.

    Null or empty text yields no spans. Rows are processed independently, so duplicates are
    preserved. An existing ``spans`` column is overwritten.
    """
    return documents.withColumn("spans", F.expr(_spans_sql("text", model)))


def redact(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans merge into the first span's placeholder. Other text and nulls are unchanged.
    """
    return documents.withColumn("text", F.expr(_redacted_sql("text", model)))


def _spans_sql(text: str, model: SpanModel) -> str:
    margin = boosting.margin_sql(
        model.trees, [f"c.features[{i}]" for i in range(len(FEATURES))]
    )
    score = f"1 / (1 + exp(-({model.slope!r}D * ({margin}) + {model.intercept!r}D)))"
    thresholds = ", ".join(
        f"{model.thresholds[generator.kind]!r}D" for generator in GENERATORS
    )
    # The leading struct fields are the sort key: a span sorts after every span that contains it.
    scored = f"""transform({candidates_sql(f"string({text})")}, c -> named_struct(
        'start', c.start, 'shortness', -c.end, 'generator', c.generator,
        'end', c.end, 'base', c.base, 'score', {score}))"""
    selected = (
        f"filter({scored}, s -> s.base OR s.score >= array({thresholds})[s.generator])"
    )
    uncovered = "filter(chosen, (s, n) -> s.base OR s.end > covered[n])"
    sorted_spans = f"""sort_array(transform({let("covered", _covered_offsets_sql("chosen"), uncovered)},
        s -> named_struct('start', s.start, 'generator', s.generator, 'span', named_struct(
            'kind', {_KINDS_SQL}[s.generator], 'start', s.start, 'end', s.end,
            'base', s.base, 'score', s.score))))"""
    spans = f"if(size(chosen) = 0, array(), transform({sorted_spans}, s -> s.span))"
    return let("chosen", f"sort_array({selected})", spans)


def _redacted_sql(text: str, model: SpanModel) -> str:
    def substring_sql(start: str, end: str) -> str:
        # UTF-32 allows constant-time indexing. Decoding strips one byte order mark, so prepend one.
        byte_slice = f"substring(wide, 4 * {start} + 1, 4 * ({end} - {start}))"
        return f"decode(X'0000FEFF' || {byte_slice}, 'UTF-32')"

    prefix_and_placeholder = (
        f"{substring_sql('covered[n]', 's.start')} || '[' || upper(s.kind) || ']'"
    )
    segments = f"transform(found, (s, n) -> if(s.start < covered[n], '', {prefix_and_placeholder}))"
    rebuilt = f"array_join({segments}, '') || {substring_sql('covered[size(found)]', 'length(whole)')}"
    rebuilt = let(
        "wide",
        "encode(whole, 'UTF-32')",
        let("covered", _covered_offsets_sql("found"), rebuilt),
    )
    redacted = let(
        "found", _spans_sql("whole", model), f"if(size(found) = 0, whole, {rebuilt})"
    )
    return let("whole", f"string({text})", redacted)


def _covered_offsets_sql(spans: str) -> str:
    """Build SQL for the running maximum end offset before each span and after the last one."""
    return prefix_scan(
        f"array(0) || transform({spans}, s -> s.end)", "greatest(earlier, later)"
    )


def _select_min_cost_threshold(
    probabilities: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the threshold minimizing held-out cost, breaking ties toward the Bayes-optimal one."""
    grid = np.linspace(0.05, 0.95, 91)
    predictions = probabilities >= grid[:, None]
    costs = false_negative_cost * (~predictions & labels).sum(axis=1) + (
        predictions & ~labels
    ).sum(axis=1)
    return round(
        float(grid[np.lexsort((abs(grid - 1 / (1 + false_negative_cost)), costs))[0]]),
        2,
    )
