"""Models over listings, with Spark MLlib: a hedonic price model, fair-price
flags, district segments, a weekly price-per-m² trend forecast, property
types predicted from titles, and near-duplicate listings.

Fitting runs on executors: ordinary least squares through MLlib's normal
equations (one distributed pass for XᵀX), k-means and naive Bayes as MLlib
estimators, trend lines from per-city sums.  Nothing is collected to the
driver but model coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    IndexToString,
    OneHotEncoder,
    RegexTokenizer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions.dates import week_start
from estatelens.functions.text import UNKNOWN


def hedonic_training_rows(current: DataFrame, listing: DataFrame) -> DataFrame:
    """Current prices with the listing's area and bedrooms, where both are
    known and area > 0."""
    feats = listing.select("listing_id", "area_sqm", "bedrooms")
    return (
        current.join(feats, "listing_id")
        .where(F.col("area_sqm").isNotNull() & (F.col("area_sqm") > 0) & F.col("bedrooms").isNotNull())
        .select(
            "listing_id",
            "city",
            "property_type",
            "price_egp",
            F.log(F.col("price_egp").cast("double")).alias("log_price"),
            F.log(F.col("area_sqm").cast("double")).alias("log_area"),
            F.col("bedrooms").cast("double").alias("bedrooms_d"),
        )
    )


def hedonic_price_model(current: DataFrame, listing: DataFrame) -> DataFrame:
    """ln(price) = intercept + city effect + type effect + b1 ln(area) +
    b2 bedrooms, by ordinary least squares; the smallest city and type (in
    code-point order) are the baselines.  Predicted price = exp(fit)."""
    rows = hedonic_training_rows(current, listing)
    # Descending alphabetical indexing puts the smallest value last, and
    # dropLast then makes it the baseline.
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="city", outputCol="city_idx", stringOrderType="alphabetDesc"),
            StringIndexer(
                inputCol="property_type", outputCol="type_idx", stringOrderType="alphabetDesc"
            ),
            OneHotEncoder(
                inputCols=["city_idx", "type_idx"], outputCols=["city_vec", "type_vec"], dropLast=True
            ),
            VectorAssembler(
                inputCols=["city_vec", "type_vec", "log_area", "bedrooms_d"], outputCol="features"
            ),
            LinearRegression(
                featuresCol="features",
                labelCol="log_price",
                solver="normal",
                regParam=0.0,
                fitIntercept=True,
                standardization=False,
            ),
        ]
    )
    model = pipeline.fit(rows)
    return model.transform(rows).select(
        "listing_id", "price_egp", F.exp("prediction").alias("predicted_price")
    )


def fair_price_flags(predictions: DataFrame, over: float = 1.3, under: float = 0.7) -> DataFrame:
    """Listings whose price is more than `over` or less than `under` times
    the model's expected price."""
    ratio = F.col("price_egp").cast("double") / F.col("predicted_price")
    return (
        predictions.select("listing_id", ratio.alias("ratio"))
        .where((F.col("ratio") > over) | (F.col("ratio") < under))
        .withColumn("flag", F.when(F.col("ratio") > over, F.lit("over")).otherwise(F.lit("under")))
    )


def district_price_clusters(current: DataFrame, listing: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Market segments of districts by median price per m², mean area and
    mean bedrooms of their current listings (standardized, k-means)."""
    feats = listing.select("listing_id", "area_sqm", "bedrooms")
    profile = (
        current.join(feats, "listing_id")
        .where(F.col("price_per_sqm").isNotNull())
        .join(listing.select("listing_id", "location_id"), "listing_id")
        .groupBy("city", "location_id")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.percentile(F.col("price_per_sqm").cast("double"), F.lit(0.5)).alias(
                "median_price_per_sqm"
            ),
            F.avg(F.col("area_sqm").cast("double")).alias("mean_area_sqm"),
            F.avg(F.col("bedrooms").cast("double")).alias("mean_bedrooms"),
        )
        .na.fill({"mean_area_sqm": 0.0, "mean_bedrooms": 0.0})
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(
                inputCols=["median_price_per_sqm", "mean_area_sqm", "mean_bedrooms"],
                outputCol="raw_features",
            ),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed),
        ]
    )
    model = pipeline.fit(profile)
    return model.transform(profile).select(
        "city",
        "location_id",
        "listings",
        "median_price_per_sqm",
        "mean_area_sqm",
        "mean_bedrooms",
        F.col("segment").cast("int").alias("segment"),
    )


def price_per_sqm_forecast(enriched: DataFrame, horizon: int = 4) -> DataFrame:
    """Per city, a least-squares trend line through the weekly mean price
    per m², extended `horizon` weeks past the city's last week.  The fit is
    five sums per city."""
    weekly = (
        enriched.where(F.col("price_per_sqm").isNotNull())
        .groupBy("city", week_start("observed_date").alias("week_start"))
        .agg(F.avg(F.col("price_per_sqm").cast("double")).alias("y"))
        .withColumn("t", F.datediff("week_start", F.lit("1970-01-05").cast("date")) / 7.0)
    )
    fit = weekly.groupBy("city").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("t").alias("st"),
        F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"),
        F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.max("week_start").alias("last_week"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(0.0)
    intercept = (F.col("sy") - slope * F.col("st")) / F.col("n")
    lines = fit.select("city", "last_week", slope.alias("slope"), intercept.alias("intercept"))
    ahead = lines.select(
        "city",
        "slope",
        "intercept",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"),
        "last_week",
    ).withColumn("week_start", F.date_add("last_week", F.col("horizon") * 7))
    t = F.datediff("week_start", F.lit("1970-01-05").cast("date")) / 7.0
    return ahead.select(
        "city",
        "week_start",
        F.col("horizon").cast("int").alias("horizon"),
        (F.col("intercept") + F.col("slope") * t).alias("forecast_price_per_sqm"),
    )


# Titles are split into runs of letters and digits.
TITLE_TOKEN_SPLIT = r"[^\p{L}\p{N}]+"


def type_classifier(num_features: int = 1 << 16) -> Pipeline:
    """Title text → property type index: hashed term frequencies, IDF
    weights, multinomial naive Bayes (one aggregation pass to fit).

    Fitting keeps one dense vector of `num_features` per class in every
    task; 2^16 buckets leave title words almost collision-free while that
    stays a few MB."""
    return Pipeline(
        stages=[
            RegexTokenizer(
                inputCol="title", outputCol="tokens", pattern=TITLE_TOKEN_SPLIT, toLowercase=True
            ),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
            IDF(inputCol="tf", outputCol="features"),
            NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0),
        ]
    )


def fit_type_classifier(known: DataFrame):
    """Fit on sightings with a type; returns (label indexer, model)."""
    indexer = StringIndexer(inputCol="property_type", outputCol="label").fit(known)
    return indexer, type_classifier().fit(indexer.transform(known))


def predict_types(indexer, model, rows: DataFrame) -> DataFrame:
    """Rows with the predicted type name and its probability."""
    scored = model.transform(rows)
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=indexer.labels)
    return to_name.transform(scored).withColumn(
        "confidence", F.array_max(vector_to_array("probability"))
    )


def property_type_from_title(sightings: DataFrame) -> DataFrame:
    """Predict the type of sightings whose cleaned type is Unknown from their
    title, with a classifier trained on the sightings that have one."""
    known = sightings.where(F.col("property_type") != UNKNOWN)
    unknown = sightings.where(F.col("property_type") == UNKNOWN)
    if known.isEmpty():
        return unknown.select(
            "ingest_seq",
            "batch_id",
            "title",
            F.lit(None).cast("string").alias("predicted_type"),
            F.lit(None).cast("double").alias("confidence"),
        )
    indexer, model = fit_type_classifier(known)
    return predict_types(indexer, model, unknown).select(
        "ingest_seq", "batch_id", "title", "predicted_type", "confidence"
    )


def near_duplicate_listings(listing: DataFrame, location: DataFrame, ptype: DataFrame) -> DataFrame:
    """Listings stored under different URLs that share a property
    signature: city, district, type, title words, area to the square metre
    and room counts.  A location or type without a row of its own is told
    apart by its id.  One row per listing of such a group, with the group's
    smallest listing id as its id; pairs are never formed."""
    words = F.array_join(
        F.array_sort(F.array_distinct(F.split(F.trim(F.regexp_replace(F.lower("title"), r"[^\p{L}\p{N}]+", " ")), " "))),
        " ",
    )
    rows = (
        listing.join(location.select("location_id", "city", "district"), "location_id", "left")
        .join(ptype.select("property_type_id", "property_type"), "property_type_id", "left")
        .select(
            "listing_id",
            "source_url",
            F.sha2(
                F.concat_ws(
                    "\u0001",
                    F.coalesce("city", F.concat(F.lit("\u0002"), "location_id"), F.lit("")),
                    F.coalesce("district", F.lit("")),
                    F.coalesce("property_type", F.concat(F.lit("\u0002"), "property_type_id"), F.lit("")),
                    words,
                    F.coalesce(F.round(F.col("area_sqm")).cast("string"), F.lit("")),
                    F.coalesce(F.col("bedrooms").cast("string"), F.lit("")),
                    F.coalesce(F.col("bathrooms").cast("string"), F.lit("")),
                ),
                256,
            ).alias("signature"),
        )
    )
    groups = (
        rows.groupBy("signature")
        .agg(
            F.min("listing_id").alias("group_id"),
            F.count(F.lit(1)).alias("group_size"),
            F.min(F.lower("source_url")).alias("_u1"),
            F.max(F.lower("source_url")).alias("_u2"),
        )
        .where(F.col("_u1") != F.col("_u2"))
        .select("signature", "group_id", "group_size")
    )
    return rows.join(groups, "signature").select("listing_id", "source_url", "group_id", "group_size")
