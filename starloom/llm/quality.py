"""Document quality scoring from text and site-level priors, using hierarchical empirical Bayes.

A classifier gives each document's evidence for being junk and for being toxic. The prior comes from
its site: each host's rate is shrunk towards the corpus rate, and each path's rate towards its
host's. Shrinkage strength is estimated from the variance between hosts and between paths. As a
result, borderline pages are decided by their site's rate, and small sites fall back to the corpus.

Only the training sample's text is shuffled. Site rates are grouped sums over all documents, so they
are partially aggregated before the shuffle regardless of host size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.tasks import configure_arrow_workers, with_computed_columns
from starloom.llm.text_classifier import train_classifier
from starloom.operators.joins import lookup
from starloom.operators.ranking import last_per_key
from starloom.session import materialize, materialize_result

DEFECT_LABELS = ("junk", "toxic")

# Lower and upper bounds on prior strength, as a pseudo-count of documents.
_WEAKEST, _STRONGEST = 2.0, 1e6


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column | str = "host",
    path: Column | str = "path",
    threshold: float = 0.5,
    sample_rows: int = 20_000,
    max_words: int = 100_000,
) -> DataFrame:
    """Score every document and flag those unlikely to be junk or toxic as `kept`.

    `labels` provides `quality` and `toxic` (0 or 1) for a subset of `doc_id`s. `host` and `path`
    identify a document's site and the section within it. The classifiers are trained on a
    hash-ordered sample of at most `sample_rows` labelled documents, with a vocabulary of at most
    `max_words`; all other steps use every document. Site rates use the label where available and
    the classifier's probability otherwise, and exclude the document being scored (leave-one-out).

    Returns one row per input row: `doc_id`; the probability of good quality from the text alone
    (`text_score`), from the `host_prior`, from the `path_prior`, and as the final `quality_score`;
    the final `toxic_score`; and `kept`, which is true if both defect probabilities are below
    `threshold`.

    A text that is null or has no words gives no evidence and is not kept. A null host or path is
    treated as a separate site. Null labels are unknown, and conflicting labels resolve to the worse
    one. If there are no labels, all documents with words are kept.
    """
    spark = configure_arrow_workers(docs.sparkSession)
    host_key = F.xxhash64(host)
    keyed_docs = docs.select(
        "doc_id",
        "text",
        host_key.alias("host"),
        F.xxhash64(host_key, path).alias("path"),
    )
    doc_labels = (
        labels.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            F.max(F.col("quality").cast("int") == 0).alias("junk"),
            F.max(F.col("toxic").cast("int") != 0).alias("toxic"),
        )
    )

    def build() -> DataFrame:
        classifier = train_classifier(
            _sample_labelled_docs(keyed_docs, doc_labels, sample_rows),
            DEFECT_LABELS,
            max_words,
        )
        classifier_bc = spark.sparkContext.broadcast(classifier)
        schema = ", ".join(
            [
                "has_words boolean",
                *(f"{defect}_evidence double" for defect in DEFECT_LABELS),
            ]
        )
        evidence_df = with_computed_columns(
            keyed_docs, lambda texts: classifier_bc.value.weigh(texts), ["text"], schema
        )
        text_probs = {
            d: _posterior(F.lit(classifier.base_rates[d]), d) for d in DEFECT_LABELS
        }
        soft_labels = {
            d: F.coalesce(F.col(d).cast("double"), text_probs[d]) for d in DEFECT_LABELS
        }
        labelled_df = (
            evidence_df.drop("text")
            .join(doc_labels, "doc_id", "left")
            .withColumns(soft_labels)
        )
        priors_df = with_site_priors(
            materialize(labelled_df, narrow=True), DEFECT_LABELS
        )
        junk_prob, toxic_prob = (
            _posterior(F.col(f"{defect}_path_prior"), defect)
            for defect in DEFECT_LABELS
        )
        return priors_df.select(
            "doc_id",
            (1 - text_probs["junk"]).alias("text_score"),
            (1 - F.col("junk_host_prior")).alias("host_prior"),
            (1 - F.col("junk_path_prior")).alias("path_prior"),
            (1 - junk_prob).alias("quality_score"),
            toxic_prob.alias("toxic_score"),
            (
                F.col("has_words") & (junk_prob < threshold) & (toxic_prob < threshold)
            ).alias("kept"),
        )

    return materialize_result(spark, build, narrow=True)


def with_site_priors(df: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    """Add `<measure>_host_prior` and `<measure>_path_prior` for each measure column in [0, 1].

    The priors are leave-one-out beta-binomial posterior means over the row's `host` and `path`.
    Both keys must be non-null, and each path must belong to a single host.
    """
    path_stats = materialize(
        df.groupBy("host", "path").agg(
            F.count("*").cast("double").alias("path_rows"),
            *(F.sum(measure).alias(f"path_{measure}") for measure in measures),
        ),
        narrow=True,
    )
    host_aggs = (
        F.sum(f"path_{name}").alias(f"host_{name}") for name in ("rows", *measures)
    )
    host_stats = path_stats.groupBy("host").agg(*host_aggs)
    site_stats = materialize(
        lookup(path_stats, host_stats, "host").drop("host"), narrow=True
    )
    priors = {}
    for measure in measures:
        prior, strengths = _estimate_hyperparameters(site_stats, measure)
        for level, strength in strengths.items():
            leave_one_out_sum = F.col(f"{level}_{measure}") - F.col(measure)
            prior = (leave_one_out_sum + strength * prior) / (
                F.col(f"{level}_rows") - 1 + strength
            )
            priors[f"{measure}_{level}_prior"] = prior
    return (
        lookup(df, site_stats, "path").withColumns(priors).select(*df.columns, *priors)
    )


def _estimate_hyperparameters(
    site_stats: DataFrame, measure: str
) -> tuple[float, dict[str, float]]:
    """Return the corpus rate and each level's method-of-moments prior strength, in rows."""
    # Host-level terms are apportioned across the host's paths, so one aggregation covers both.
    terms = {
        "rows": "path_rows",
        "total": f"path_{measure}",
        "hosts": "path_rows / host_rows",
        "paths": "1D",
        "host_squares": f"path_{measure} * host_{measure} / host_rows",
        "path_squares": f"path_{measure} * path_{measure} / path_rows",
        "host_sizes": "path_rows * host_rows",
        "path_sizes": "path_rows * path_rows / host_rows",
    }
    totals = site_stats.selectExpr(
        *(f"coalesce(sum({expr}), 0) AS {name}" for name, expr in terms.items())
    ).first()
    rate = (totals.total + 0.5) / (totals.rows + 2)
    num_rows = max(totals.rows, 1)
    variance = rate * (1 - rate)

    def estimate_strength(
        sum_of_squares: float, degrees_of_freedom: float, weight: float
    ) -> float:
        excess = sum_of_squares - degrees_of_freedom * variance
        if degrees_of_freedom < 0.5 or excess <= 0:
            return _STRONGEST
        return min(max(variance * weight / excess - 1, _WEAKEST), _STRONGEST)

    between_host_squares = totals.host_squares - totals.total**2 / num_rows
    return rate, {
        "host": estimate_strength(
            between_host_squares,
            totals.hosts - 1,
            num_rows - totals.host_sizes / num_rows,
        ),
        "path": estimate_strength(
            totals.path_squares - totals.host_squares,
            totals.paths - totals.hosts,
            num_rows - totals.path_sizes,
        ),
    }


def _posterior(prior: Column, defect: str) -> Column:
    prior = F.least(F.greatest(prior, F.lit(1e-9)), F.lit(1 - 1e-9))
    return 1 / (1 + (1 - prior) / prior * F.exp(-F.col(f"{defect}_evidence")))


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Return texts and labels for up to `sample_size` documents, broadcasting only the labels."""
    matched_labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = materialize(
        matched_labels.orderBy(F.xxhash64("doc_id")).limit(sample_size)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return last_per_key(sampled_docs, "doc_id", [F.xxhash64("text")])
