"""Unsupervised discovery of recurring themes in ticket subjects."""

from pyspark.ml.feature import IDF, HashingTF, StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from contactloom.functions.aggregates import last_by, zero_if_null, sorted_records
from contactloom.functions.text import ACCENTED_CHARS, UNACCENTED_CHARS, words
from contactloom.learning.clusters import k_means
from contactloom.learning.models import NUM_HASHED_FEATURES
from contactloom.plans.staging import stage, stage_and_measure
from contactloom.sources.literals import create_literal_df

NUM_TOP_WORDS = 5
# Minimum share of a theme's records that must contain a word for it to be listed as a top word.
MIN_WORD_SHARE = 0.2

# Email prefixes, greetings and generic requests for help, which say nothing about a ticket's theme.
SUBJECT_STOP_WORDS = """
    re rv fwd enc ref asunto assunto hola ola urgente favor gracias obrigado obrigada
    consulta duvida ayuda ajuda necesito preciso hago faco ayer ontem tercera terceira vez escribo escrevo
""".split()


def cluster_subject_themes(claims: DataFrame, num_themes: int = 60) -> DataFrame:
    """Cluster subjects into themes using spherical k-means on TF-IDF vectors.

    Themes are numbered by descending size. Each lists its top words, most frequent subject and most
    frequent non-null typification. A theme is a ``candidate`` for a new category if most of its records
    share a word, but no typification covers half of its labelled records. A theme without top words is
    a catch-all for unrelated subjects. Subjects with no usable terms form one such theme, so every
    record is counted. Subjects with the same terms are clustered as one weighted point.
    """
    has_terms = size("terms") > 0
    subjects, stats = stage_and_measure(
        _count_subjects(claims), "subjects", usable=count_if(has_terms)
    )
    subjects, no_terms_df = subjects.filter(has_terms), subjects.filter(
        ~has_terms
    ).withColumn("theme", lit(-1))
    if not stats["usable"]:
        return _describe_themes(no_terms_df)

    hashing_tf = HashingTF(
        inputCol="terms", outputCol="counts", numFeatures=NUM_HASHED_FEATURES
    )
    # Add an empty document so that no term has zero IDF and no subject gets a zero vector.
    corpus = subjects.select("terms").union(
        create_literal_df(claims.sparkSession, [{"terms": []}], "terms array<string>")
    )
    idf_model = IDF(inputCol="counts", outputCol="features").fit(
        hashing_tf.transform(corpus)
    )
    features = idf_model.transform(hashing_tf.transform(subjects))
    clustered = k_means(
        features,
        k=num_themes,
        distanceMeasure="cosine",
        weightCol="records",
        predictionCol="theme",
    )
    return _describe_themes(
        stage(
            clustered.select(*subjects.columns, "theme").union(no_terms_df),
            "themed-subjects",
        )
    )


def _count_subjects(claims: DataFrame) -> DataFrame:
    """Count distinct ``records`` and pick the most frequent ``subject`` per term set and typification.

    Term sets exclude stop words.
    """
    defaults = [
        word
        for lang in ("spanish", "portuguese")
        for word in StopWordsRemover.loadDefaultStopWords(lang)
    ]
    stop_words = [
        word.translate(str.maketrans(ACCENTED_CHARS, UNACCENTED_CHARS))
        for word in defaults
    ] + SUBJECT_STOP_WORDS
    terms = F.filter(
        array_distinct(words("subject_desc")), lambda word: ~word.isin(stop_words)
    )

    records = claims.selectExpr(
        "ticket_id", "subject_desc", "claim_ai_typification AS typification"
    ).distinct()
    subject_counts = records.groupBy("subject_desc", "typification").count()
    return subject_counts.groupBy(sort_array(terms).alias("terms"), "typification").agg(
        F.sum("count").alias("records"),
        last_by("subject_desc", "count").alias("subject"),
    )


def _describe_themes(subjects: DataFrame) -> DataFrame:
    record_count = col("records")
    label = col("typification")
    frequency_window = Window.partitionBy("theme").orderBy(desc("uses"), "word")
    top_words = (
        subjects.select("theme", record_count, explode("terms").alias("word"))
        .groupBy("theme", "word")
        .agg(F.sum(record_count).alias("uses"))
        .withColumn("rank", row_number().over(frequency_window))
        .filter(col("rank") <= NUM_TOP_WORDS)
        .groupBy("theme")
        .agg(sorted_records("rank", "word", "uses").alias("leading"))
    )
    labelled_count = when(label.isNotNull(), record_count)
    theme_stats = (
        subjects.groupBy("theme", label)
        .agg(
            F.sum(record_count).alias("records"),
            F.max(struct(record_count, "subject")).alias("example"),
        )
        .groupBy("theme")
        .agg(
            F.sum(record_count).alias("records"),
            F.max("example")["subject"].alias("example_subject"),
            last_by(label, labelled_count).alias("main_typification"),
            (F.max(labelled_count) / F.sum(labelled_count)).alias(
                "main_typification_share"
            ),
        )
    )
    is_coherent = zero_if_null(array_max("leading.uses")) * 2 > record_count
    summary = theme_stats.join(top_words, "theme", "left").withColumn(
        "leading", coalesce("leading", array())
    )
    return summary.select(
        row_number()
        .over(Window.orderBy(desc(record_count), "leading"))
        .alias("theme_no"),
        F.filter("leading", lambda word: word["uses"] >= record_count * MIN_WORD_SHARE)[
            "word"
        ].alias("words"),
        "example_subject",
        record_count,
        (record_count / F.sum(record_count).over(Window.partitionBy())).alias("share"),
        "main_typification",
        "main_typification_share",
        (is_coherent & (zero_if_null("main_typification_share") < 0.5)).alias(
            "candidate"
        ),
    )
