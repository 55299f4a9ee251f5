"""Learned models over postings, trained and applied with Spark ML.

Every model is a Spark ML pipeline fitted on a training split only and saved
under the source's output root, so it can be reloaded to score new postings.
The split is fixed by the job id: ids ending in '0' or '1' are held out.
"""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    IndexToString,
    NGram,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiring_mart.functions.epoch import epoch_date
from hiring_mart.functions.text import normal_person_name
from hiring_mart.operators.keys import lower_median
from hiring_mart.operators.reshape import applications, complete_person, distinct_skills
from hiring_mart.plans.analytics import job_skill_sets
from hiring_mart.sources.storage import ensure_checkpoint_dir, mart_root
from hiring_mart.sources.tables import read_postings


def held_out(id_col: str = "id"):
    return F.col(id_col).endswith("0") | F.col(id_col).endswith("1")


def title_sector_examples(postings: DataFrame) -> DataFrame:
    return postings.select("id", "title", "sector").dropna(how="any").distinct()


def title_sector_pipeline() -> Pipeline:
    """Words and word pairs of the title, TF-IDF weighted, into a multinomial naive Bayes model."""
    return Pipeline(
        stages=[
            StringIndexer(inputCol="sector", outputCol="label"),
            RegexTokenizer(inputCol="title", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
            NGram(n=2, inputCol="words", outputCol="pairs"),
            HashingTF(inputCol="words", outputCol="tf_words", numFeatures=1 << 14),
            HashingTF(inputCol="pairs", outputCol="tf_pairs", numFeatures=1 << 14),
            VectorAssembler(inputCols=["tf_words", "tf_pairs"], outputCol="tf"),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            NaiveBayes(modelType="multinomial", smoothing=0.5),
        ]
    )


def title_sector_classifier(postings: DataFrame, model_path: str | None = None) -> DataFrame:
    """Predict each held-out posting's sector from its title, with a model trained on the rest."""
    examples = title_sector_examples(postings)
    train = examples.where(~held_out())
    test = examples.where(held_out())
    model = title_sector_pipeline().fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    labels = model.stages[0].labels
    scored = model.transform(test)
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_sector", labels=labels)
    return to_name.transform(scored).select("id", "title", "sector", "predicted_sector")


def title_sector_classifier_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the title-to-sector classifier, save it, and score the held-out postings."""
    path = f"{mart_root(spark, source_dir)}/models/title_sector_classifier"
    return title_sector_classifier(read_postings(spark, source_dir), path)


def applicant_volume_examples(postings: DataFrame) -> DataFrame:
    """Posting attributes usable before any application arrives, and the applicant count y."""
    return postings.where(F.col("id").isNotNull()).select(
        "id",
        F.coalesce(F.col("adverts.activeDays"), F.lit(-1)).cast("double").alias("active_days"),
        F.coalesce(F.size("benefits"), F.lit(-1)).cast("double").alias("n_benefits"),
        F.coalesce(F.col("benefits"), F.array().cast("array<string>")).alias("benefit_list"),
        F.greatest(F.coalesce(F.size("applicants"), F.lit(0)), F.lit(0)).cast("int").alias("y"),
    )


def fit_applicant_volume(train: DataFrame) -> DataFrame:
    """The fitted model: the median applicant count per benefit count, plus an overall median.

    A conditional median minimises absolute error; the benefit count (-1 when
    the list is missing) is the attribute that carries the signal. Returns
    one row per benefit count seen in training and one with a null count
    holding the overall median, used for counts never seen.
    """
    per_count = lower_median(train, ["n_benefits"], "y", "prediction")
    overall = lower_median(train.withColumn("n_benefits", F.lit(None).cast("double")), ["n_benefits"], "y", "prediction")
    return per_count.unionByName(overall)


def apply_applicant_volume(model: DataFrame, rows: DataFrame) -> DataFrame:
    overall = model.where(F.col("n_benefits").isNull()).select("prediction").first()
    fallback = F.lit(float(overall["prediction"]) if overall else 0.0)
    known = model.where(F.col("n_benefits").isNotNull())
    scored = rows.join(known, "n_benefits", "left")
    return scored.select("id", "y", F.coalesce(F.col("prediction").cast("double"), fallback).alias("prediction"))


def applicant_volume_model(postings: DataFrame, model_path: str | None = None) -> DataFrame:
    """Predict each held-out posting's number of applicants from its benefits."""
    examples = applicant_volume_examples(postings)
    model = fit_applicant_volume(examples.where(~held_out()))
    if model_path:
        model.write.mode("overwrite").parquet(model_path)
        model = model.sparkSession.read.parquet(model_path)
    return apply_applicant_volume(model, examples.where(held_out()))


def applicant_volume_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the applicant-volume model, save it, and score the held-out postings."""
    path = f"{mart_root(spark, source_dir)}/models/applicant_volume_model"
    return applicant_volume_model(read_postings(spark, source_dir), path)


def skill_recommendation(postings: DataFrame, min_support: float = 0.002, min_confidence: float = 0.2,
                         top: int = 5, model_path: str | None = None) -> DataFrame:
    """Skills a person could add, from association rules mined over applications' skill sets.

    FP-growth mines frequent skill sets and rules X -> s over the
    applications; a person (all skills they ever listed) is offered
    each s they do not list whose antecedent they cover, ranked by the rule's
    confidence (ties by lift, then skill), at most ``top`` per person.
    """
    apps = applications(postings)
    baskets = apps.select(distinct_skills(F.col("app.skills")).alias("items")).where(F.size("items") > 0)
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    if model_path:
        model.write().overwrite().save(model_path)
    elements = postings.select(F.explode("applicants").alias("app")).where(complete_person(F.col("app")))
    people = (
        elements.select("app.firstName", "app.lastName", "app.age", F.explode(distinct_skills(F.col("app.skills"))).alias("skill"))
        .groupBy("firstName", "lastName", "age")
        .agg(F.collect_set("skill").alias("skills"))
    )
    # The minimum support bounds the number of rules, however many applications there are, so they go to every task.
    # A rule meets a person once, by its antecedent's first skill; the person's other skills come along to compare the rest.
    ensure_checkpoint_dir(postings.sparkSession)
    rules = model.associationRules.checkpoint(eager=True)
    rules = rules.select(F.col("antecedent")[0].alias("listed"), "antecedent", F.explode("consequent").alias("skill"), "confidence", "lift")
    person_cols = ["firstName", "lastName", "age"]
    covered = F.size(F.array_except("antecedent", "skills")) == 0
    offered = (
        people.select(*person_cols, "skills", F.explode("skills").alias("listed"))
        .join(F.broadcast(rules), "listed")
        .where(covered & ~F.array_contains("skills", F.col("skill")))
    )
    offers = offered.groupBy(*person_cols, "skill").agg(
        F.max("confidence").alias("confidence"), F.max("lift").alias("lift")
    )
    order = Window.partitionBy("firstName", "lastName", "age").orderBy(
        F.col("confidence").desc(), F.col("lift").desc(), F.col("skill")
    )
    return offers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def skill_recommendation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mine skill association rules, save the model, and recommend skills to each applicant."""
    path = f"{mart_root(spark, source_dir)}/models/skill_recommendation"
    return skill_recommendation(read_postings(spark, source_dir), model_path=path)


def job_skill_clusters(postings: DataFrame, k: int = 12, min_skills: int = 1, seed: int = 5,
                       model_path: str | None = None) -> DataFrame:
    """Jobs grouped by the skills their applicants offer (k-means over TF-IDF skill vectors)."""
    # Fitting, assigning and counting all read the skill sets, which are gathered once.
    ensure_checkpoint_dir(postings.sparkSession)
    sets = job_skill_sets(postings, min_skills).checkpoint(eager=True)
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="skills", outputCol="tf", numFeatures=1 << 14, binary=True),
            IDF(inputCol="tf", outputCol="features"),
            KMeans(k=k, seed=seed, maxIter=40),
        ]
    )
    model = pipeline.fit(sets)
    if model_path:
        model.write().overwrite().save(model_path)
    clustered = model.transform(sets).select("id", F.col("prediction").alias("cluster"), F.size("skills").alias("n_skills"))
    sizes = clustered.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clustered.join(sizes, "cluster").select("id", "cluster", "n_skills", "cluster_size")


def job_skill_clusters_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster jobs by their applicants' skills and save the clustering model."""
    path = f"{mart_root(spark, source_dir)}/models/job_skill_clusters"
    return job_skill_clusters(read_postings(spark, source_dir), model_path=path)


def applicant_identity_resolution(postings: DataFrame, max_year_gap: int = 1) -> DataFrame:
    """Applicant records resolved into persons.

    A record is a complete (firstName, lastName, age) with the birth year that
    its application date suggests, the application year minus the age. Names are
    compared loosely (Unicode normal form, case folded, blanks collapsed, accents
    removed), which merges spelling variants. One person's suggested years differ
    by at most ``max_year_gap``, as some applications come before the birthday and
    some after it. Within one loose name, a person takes the earliest year that is
    left and those within the gap after it, so namesakes never chain together over
    the years. Without a usable date nothing but name and age can be compared: such
    records have no birth year, and those of equal loose name and age are one person.
    """
    apps = applications(postings)
    records = apps.select(
        F.col("app.firstName").alias("firstName"),
        F.col("app.lastName").alias("lastName"),
        F.col("app.age").alias("age"),
        (F.year(epoch_date("app.applicationDate")) - F.col("app.age")).alias("birth_year"),
    )
    records = records.groupBy("firstName", "lastName", "age", "birth_year").agg(F.count(F.lit(1)).alias("applications"))
    names = records.select("firstName", "lastName").distinct().select(
        "firstName",
        "lastName",
        normal_person_name("firstName").alias("first_key"),
        normal_person_name("lastName").alias("last_key"),
    )
    keyed = records.join(names, ["firstName", "lastName"])

    def with_next(firsts: Column, year: Column) -> Column:
        apart = F.coalesce(year - F.try_element_at(firsts, F.lit(-1)) > max_year_gap, F.lit(True))
        return F.when(apart, F.concat(firsts, F.array(year))).otherwise(firsts)

    # A loose name has at most a few hundred distinct years, however many records share it.
    years = keyed.groupBy("first_key", "last_key").agg(F.array_sort(F.collect_set("birth_year")).alias("years"))
    persons = years.select(
        "first_key", "last_key", F.aggregate("years", F.array().cast("array<int>"), with_next).alias("first_years")
    )
    own = F.array_max(F.filter("first_years", lambda year: year <= F.col("birth_year")))
    told_apart_by = F.coalesce(F.concat(F.lit("born "), own.cast("string")), F.concat(F.lit("aged "), F.col("age").cast("string")))
    person = F.sha2(F.concat_ws("\u0001", "first_key", "last_key", told_apart_by), 256)
    resolved = keyed.join(persons, ["first_key", "last_key"]).withColumn("person_id", F.substring(person, 1, 16))
    sizes = resolved.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("person_records"), F.sum("applications").alias("person_applications")
    )
    return resolved.join(sizes, "person_id").select(
        "firstName", "lastName", "age", "birth_year", "applications", "person_id", "person_records", "person_applications"
    )


def applicant_identity_resolution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve applicant records into persons across spelling variants, birthdays and namesakes."""
    return applicant_identity_resolution(read_postings(spark, source_dir))
