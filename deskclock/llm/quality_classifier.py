"""Classify document quality from text features and empirical Bayes site priors.

A classifier gives each text a log-likelihood ratio. Its prior comes from the other documents with
the same path and host: a path's rate of good documents is shrunk toward the host's rate, and the
host's toward the corpus rate. The shrinkage strength is estimated from the between-site variance
in excess of sampling noise. Small sites therefore stay close to their parent's rate, while large
sites are dominated by their own data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskclock.llm.batches import map_values
from deskclock.llm.documents import to_utf8_bytes, document_key, exclude_documents
from deskclock.llm.quality_model import QualityModel, extract_features
from deskclock.operators.keys import deduplicate_by_precedence
from deskclock.operators.skew import join_dimension
from deskclock.storage.scratch import materialize

MAX_TRAINING_ROWS = 20_000

# Lower and upper bounds on the prior strength, as a pseudo-count of documents.
PRIOR_STRENGTHS = (2.0, 1e6)


def site_columns_from_url(url: Column) -> dict[str, Column]:
    """Derive the ``host`` and ``path`` arguments from a URL, using its first directory as path."""
    host = F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")
    path = F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)
    return {"host": host, "path": path}


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return ``doc_id, text_probability, host_prior, path_prior, probability, kept`` for each row.

    ``labels`` assigns a ``quality`` of 0 or 1 to a subset of ids. The classifier is trained on a
    random sample of at most ``max_training_rows`` of them; the priors use all documents. Null
    labels are ignored and conflicting ones are averaged. Without labels, every text is kept.

    A document is kept if its ``probability`` of being good is at least ``threshold``. A null or
    blank text has probability 0 and does not affect the site priors. A null host or path is
    treated as a separate site. Duplicate rows are each returned and each count toward their site.
    """
    scores_df = _score_documents(docs, labels, host, path, threshold, max_training_rows)
    return scores_df.select("key.doc_id", *scores_df.drop("key").columns)


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Drop documents with any row rejected by :func:`classify_quality`; keep the rest unchanged."""
    scores_df = _score_documents(docs, labels, host, path, threshold, max_training_rows)
    return exclude_documents(docs, scores_df.where("not kept"))


def _score_documents(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float,
    max_training_rows: int,
) -> DataFrame:
    host = host.cast("string").alias("host")
    path = path.cast("string").alias("path")
    site_keys = F.struct(host).alias("host"), F.struct(host, path).alias("site")
    texts_df = docs.select(document_key(), *site_keys, to_utf8_bytes())
    features_df = materialize(
        map_values(texts_df, "text", _extract_feature_row, "features array<float>")
    )
    model = _fit_model(
        features_df.where(F.isnotnull("features")), labels, max_training_rows
    )
    scored_df = features_df.withColumn(
        "evidence", model.evidence(F.col("features"))
    ).drop("features")
    scored_df = scored_df.withColumn(
        "good", _sigmoid(F.col("evidence") + model.prior_log_odds)
    )

    with_priors_df = _with_site_priors(scored_df)
    prior_log_odds = F.log("path_prior") - F.log(1 - F.col("path_prior"))
    probability = F.zeroifnull(_sigmoid(F.col("evidence") + prior_log_odds))
    return with_priors_df.select(
        "key",
        F.zeroifnull("good").alias("text_probability"),
        "host_prior",
        "path_prior",
        probability.alias("probability"),
        (probability >= threshold).alias("kept"),
    )


def _extract_feature_row(text: bytes) -> list[list[float] | None]:
    return [extract_features(text) if text.strip() else None]


def _fit_model(
    features_df: DataFrame, labels: DataFrame, max_rows: int
) -> QualityModel:
    doc_id = F.col("doc_id").cast("long")
    label = F.col("quality").cast("boolean").cast("double")
    valid_labels_df = labels.select(
        doc_id.alias("doc_id"), label.alias("good")
    ).dropna()
    mean_labels_df = valid_labels_df.groupBy("doc_id").agg(F.avg("good").alias("good"))
    deduplicated_df = deduplicate_by_precedence(
        features_df.select("key.*", "features"), ["doc_id"], ["text_hash"]
    )
    labelled_df = materialize(deduplicated_df.join(mean_labels_df, "doc_id"))
    # Downsample before the sort and limit, or every task would send a full sample to be merged.
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    downsampled_df = labelled_df.where(sample_key * labelled_df.count() <= 2 * max_rows)
    sample = (
        downsampled_df.orderBy(sample_key, "doc_id")
        .limit(max_rows)
        .select("features", "good")
        .toArrow()
    )
    features = sample["features"].combine_chunks().flatten().to_numpy().astype(float)
    return QualityModel.fit(features, sample["good"].to_numpy())


def _with_site_priors(scored_df: DataFrame) -> DataFrame:
    """Add the leave-one-out posterior rates of good documents for each row's host and path."""
    p_good = F.col("good")
    path_stats_df = materialize(
        scored_df.groupBy("host", "site").agg(
            F.count(p_good).alias("path_docs"),
            F.zeroifnull(F.sum(p_good)).alias("path_good"),
            F.zeroifnull(F.var_pop(p_good) * F.count(p_good)).alias("path_scatter"),
        )
    )
    doc_count = F.sum("path_docs")
    good_sum = F.sum("path_good")
    between_paths = F.sum(F.try_divide(F.col("path_good") ** 2, F.col("path_docs")))
    sum_squares = (
        F.sum("path_scatter") + between_paths - F.try_divide(good_sum**2, doc_count)
    )
    host_stats_df = materialize(
        path_stats_df.groupBy("host").agg(
            doc_count.alias("host_docs"),
            good_sum.alias("host_good"),
            sum_squares.alias("host_scatter"),
        )
    )
    total_docs, total_good = host_stats_df.agg(
        F.sum("host_docs"), F.sum("host_good")
    ).first()
    corpus_rate = F.lit(((total_good or 0) + 1) / ((total_docs or 0) + 2))
    site_stats_df = materialize(
        join_dimension(path_stats_df, host_stats_df, ["host"]).drop("host")
    )

    def posterior_mean(
        level: str, prior_mean: Column, strength: float, held_out: Column
    ) -> Column:
        other_docs = F.col(f"{level}_docs") - held_out.isNotNull().cast("long")
        other_good = F.col(f"{level}_good") - F.zeroifnull(held_out)
        clamped_good = F.least(F.greatest(other_good, F.lit(0)), other_docs)
        return (clamped_good + strength * prior_mean) / (other_docs + strength)

    host_strength = _estimate_prior_strength(host_stats_df, "host", corpus_rate)
    host_rate = posterior_mean(
        "host", corpus_rate, host_strength, F.lit(None).cast("double")
    )
    path_strength = _estimate_prior_strength(site_stats_df, "path", host_rate)
    return (
        join_dimension(scored_df, site_stats_df, ["site"])
        .withColumn(
            "host_prior", posterior_mean("host", corpus_rate, host_strength, p_good)
        )
        .withColumn(
            "path_prior",
            posterior_mean("path", F.col("host_prior"), path_strength, p_good),
        )
    )


def _estimate_prior_strength(
    stats_df: DataFrame, level: str, prior_mean: Column
) -> float:
    """Estimate the ratio of within-group to between-group variance by the method of moments."""
    doc_count = F.col(f"{level}_docs")
    good_sum = F.col(f"{level}_good")
    squared_deviations = F.sum(doc_count * (good_sum / doc_count - prior_mean) ** 2)
    moments = (
        F.count("*"),
        F.sum(doc_count),
        F.sum(f"{level}_scatter"),
        squared_deviations,
    )
    num_groups, total_docs, ss_within, ss_between = (
        stats_df.where(doc_count > 0).agg(*moments).first()
    )
    min_strength, max_strength = PRIOR_STRENGTHS
    if not num_groups or total_docs == num_groups:
        return max_strength
    var_within = ss_within / (total_docs - num_groups)
    var_between = (ss_between - num_groups * var_within) / total_docs
    return (
        min(max(var_within / var_between, min_strength), max_strength)
        if var_between > 0
        else max_strength
    )


def _sigmoid(log_odds: Column) -> Column:
    return (1 + F.tanh(log_odds / 2)) / 2
