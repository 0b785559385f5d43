"""Text-model enrichment: prompts, model calls, reply parsing and the published insight tables.

Customers get a persona and a retention strategy, products cross-sell and
upsell advice. Model replies are free text; their fields are read with
Spark's JSON functions, never a Python parser. Only the model call itself
runs Python, batched over Arrow in ``mapInPandas``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from shoplake.functions.replies import reply_object, string_field
from shoplake.operators.dedup import latest_per_key
from shoplake.operators.measures import ratio
from shoplake.sources.tables import VERSIONS, current_table, read_log, replace_table

# Prompt texts sent to the model; the model is asked for one JSON object.
PROMPT_HEADER = "Respond with ONLY a JSON object. No markdown, no code blocks."
CUSTOMER_FORMAT = 'Format: {"persona":"2-sentence customer profile","strategy":"one specific retention action"}'
PRODUCT_FORMAT = (
    'Format: {"cross_sell":"complementary product suggestion",'
    '"upsell":"premium version or accessory suggestion"}'
)

# Fallback texts used when a reply lacks a field.
CUSTOMER_FALLBACKS = ("Valued customer", "Monitor engagement")
PRODUCT_FALLBACKS = ("No cross-sell strategy", "Basic upsell")

# Reply keys per subject type.
CUSTOMER_KEYS = ("persona", "strategy")
PRODUCT_KEYS = ("cross_sell", "upsell")

# Model call settings.
DEFAULT_TEMPERATURE = 0.1
DEFAULT_MAX_TOKENS = 150

CUSTOMER_AI_RAW_SCHEMA = StructType([
    StructField("customer_id", StringType()),
    StructField("reply_id", LongType()),
    StructField("persona", StringType()),
    StructField("strategy", StringType()),
    StructField("status", StringType()),
    StructField("generated_at", TimestampType()),
])


def _now(now) -> Column:
    return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")


def customer_prompts(analyst: DataFrame) -> DataFrame:
    """Reply-in-JSON prompts for customers with orders, a segment and a churn label (masked data only)."""
    eligible = analyst.where(
        (F.col("order_count") > 0) & F.col("customer_segment").isNotNull() & F.col("churn_risk").isNotNull()
    )
    prompt = F.concat(
        F.lit(PROMPT_HEADER + "\n" + CUSTOMER_FORMAT + "\nSegment:"),
        F.col("customer_segment"), F.lit(" Risk:"), F.col("churn_risk"),
    )
    return eligible.select("customer_id", "customer_segment", "churn_risk", prompt.alias("prompt"))


def product_prompts(products: DataFrame) -> DataFrame:
    """Reply-in-JSON prompts for products with an id, a name and a category; only id and prompt leave."""
    eligible = products.where(
        F.col("product_id").isNotNull() & F.col("product_name").isNotNull() & F.col("category").isNotNull()
    )
    prompt = F.concat(
        F.lit(PROMPT_HEADER + "\n" + PRODUCT_FORMAT + "\nProduct:"),
        F.col("product_name"), F.lit(" Category:"), F.col("category"),
    )
    return eligible.select("product_id", prompt.alias("prompt"))


def shard_of(key: Column | str, shards: int = 4) -> Column:
    """A shard number in ``[0, shards)`` that depends on the key alone."""
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(k), F.lit(shards)).cast("int")


def prompt_shards(prompts: DataFrame, shards: int = 4) -> DataFrame:
    """Disjoint, exhaustive hash shards of the product prompts."""
    return prompts.select("product_id", shard_of("product_id", shards).alias("shard"))


def in_shards(subjects: DataFrame, key: str, work: Callable[[DataFrame], DataFrame], root: str, shards: int = 4) -> DataFrame:
    """``work`` applied to one hash shard of the subjects after the other, each written under ``root``; returns all results.

    A shard that is complete there is not worked on again, so a run that
    stopped goes on with the shard that failed. Subjects without a key belong
    to a shard like any other.
    """
    spark, results = subjects.sparkSession, []
    for shard in range(shards):
        place, result = f"{root}/shard-{shard}", work(subjects.where(shard_of(key, shards) == shard))
        if read_log(spark, f"{place}/log", VERSIONS).isEmpty():
            replace_table(result, place)
        results.append(current_table(spark, place, result.schema))
    return reduce(DataFrame.unionByName, results)


def reply_fields(replies: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Both fields of every reply, with per-field fallbacks, a parsed flag and a fallback flag.

    Customer fields fall back when missing, not a string or empty; product
    fields fall back when missing or not a string, and keep empty strings.
    ``carried`` columns are passed on.
    """
    obj = reply_object(F.col("raw_text"))
    is_customer = F.col("subject_type") == "customer"
    c1, c2 = (string_field(obj, k) for k in CUSTOMER_KEYS)
    p1, p2 = (string_field(obj, k) for k in PRODUCT_KEYS)
    c1 = F.when(c1 != "", c1)
    c2 = F.when(c2 != "", c2)
    raw1 = F.when(is_customer, c1).otherwise(p1)
    raw2 = F.when(is_customer, c2).otherwise(p2)
    fb1 = F.when(is_customer, F.lit(CUSTOMER_FALLBACKS[0])).otherwise(F.lit(PRODUCT_FALLBACKS[0]))
    fb2 = F.when(is_customer, F.lit(CUSTOMER_FALLBACKS[1])).otherwise(F.lit(PRODUCT_FALLBACKS[1]))
    parsed = replies.select("reply_id", "subject_type", "subject_id", obj.isNotNull().alias("parsed"),
                            raw1.alias("_f1"), raw2.alias("_f2"), fb1.alias("_fb1"), fb2.alias("_fb2"), *carried)
    return parsed.select(
        "reply_id", "subject_type", "subject_id",
        F.coalesce("_f1", "_fb1").alias("field_1"),
        F.coalesce("_f2", "_fb2").alias("field_2"),
        "parsed",
        (F.col("_f1").isNull() | F.col("_f2").isNull()).alias("used_fallback"),
        *carried,
    )


def latest_reply(replies: DataFrame, subject_type: str) -> DataFrame:
    """Each subject's newest reply of a type: greatest generated_at, then greatest reply_id."""
    typed = replies.where(F.col("subject_type") == subject_type).select(
        "generated_at", "reply_id", "subject_id", "subject_type", "raw_text", "status", "prompt"
    )
    return latest_per_key(typed, F.col("subject_id"), ["generated_at", "reply_id"], key_name="_subject").drop(
        "_subject"
    )


def customer_ai_raw(analyst: DataFrame, replies: DataFrame) -> DataFrame:
    """Persona and strategy for every customer reply of an eligible customer; failures keep fallbacks."""
    eligible = customer_prompts(analyst).select(F.col("customer_id").alias("subject_id"))
    mine = replies.where(F.col("subject_type") == "customer").join(eligible, "subject_id", "left_semi")
    status = F.coalesce(F.col("status"), F.lit(""))
    ok = status == ""
    return reply_fields(mine, ("status", "generated_at")).select(
        F.col("subject_id").alias("customer_id"),
        "reply_id",
        F.when(ok, F.col("field_1")).otherwise(F.lit(CUSTOMER_FALLBACKS[0])).alias("persona"),
        F.when(ok, F.col("field_2")).otherwise(F.lit(CUSTOMER_FALLBACKS[1])).alias("strategy"),
        status.alias("status"),
        "generated_at",
    )


def customer_concierge(raw: DataFrame, now=None) -> DataFrame:
    """The newest result per customer as one insight text, with status success or error."""
    latest = latest_per_key(
        raw.select("generated_at", "reply_id", "customer_id", "persona", "strategy", "status"),
        F.col("customer_id"), ["generated_at", "reply_id"], key_name="_k",
    )
    return latest.select(
        "customer_id", "persona", "strategy",
        _now(now).alias("generated_at"),
        F.concat(F.lit("Persona: "), F.col("persona"), F.lit("\nStrategy: "), F.col("strategy"))
        .alias("persona_and_strategy"),
        F.when(F.col("status") == "", F.lit("success")).otherwise(F.lit("error")).alias("generation_status"),
    )


def product_upsell(products: DataFrame, replies: DataFrame, now=None) -> DataFrame:
    """Advice per eligible product from its newest reply when that reply succeeded; failures drop."""
    eligible = product_prompts(products).select(F.col("product_id").alias("subject_id"))
    latest = latest_reply(replies.join(eligible, "subject_id", "left_semi"), "product")
    ok = latest.where(F.col("status") == "")
    fields = reply_fields(ok)
    return fields.select(
        F.col("subject_id").alias("product_id"),
        F.col("field_1").alias("cross_sell"),
        F.col("field_2").alias("upsell"),
        _now(now).alias("generated_at"),
        F.concat(F.lit("Cross-sell: "), F.col("field_1"), F.lit("\nUpsell: "), F.col("field_2"))
        .alias("upsell_strategy"),
        F.lit("success").alias("generation_status"),
    )


def ai_enriched_profiles(dim: DataFrame, concierge: DataFrame, top: DataFrame) -> DataFrame:
    """Unmasked customer metrics with the newest insight and the top category."""
    insight = concierge.select("customer_id", "persona_and_strategy", "generation_status", "generated_at")
    return dim.join(insight, "customer_id", "left").join(top.select("customer_id", "top_category"),
                                                          "customer_id", "left").select(
        "customer_id", "customer_name", "customer_segment", "churn_risk", "country", "total_lifetime_value",
        "order_count", "avg_order_value", "last_purchase_date", "days_since_last_purchase",
        "persona_and_strategy", "generation_status", "generated_at", "top_category",
    )


def mart_executive_summary_enriched(mart: DataFrame, concierge: DataFrame) -> DataFrame:
    """The executive mart plus the customer's insight text and its status."""
    insight = concierge.select(
        "customer_id", F.col("persona_and_strategy").alias("ai_insight"),
        F.col("generation_status").alias("ai_status"),
    )
    return mart.join(insight, "customer_id", "left").select(*mart.columns, "ai_insight", "ai_status")


# Share of successes above which enrichment is healthy, and at or above which it is investigated.
HEALTHY_RATE = 0.95
INVESTIGATE_RATE = 0.90
# Share of errors above which publication is held.
HOLD_ERROR_SHARE = 0.05


def enrichment_health(raw: DataFrame, products: DataFrame, replies: DataFrame) -> DataFrame:
    """Subjects, successes, errors and a health label per subject type for the latest enrichment.

    Customers are judged by their newest result in ``raw`` (the rows the
    concierge table publishes); products by their newest reply, among
    eligible products that were ever called.
    """
    newest = latest_per_key(raw.select("generated_at", "reply_id", "customer_id", "status"),
                            F.col("customer_id"), ["generated_at", "reply_id"], key_name="_k")
    customers = newest.agg(
        F.count(F.lit(1)).alias("subjects"),
        F.count_if(F.col("status") == "").alias("successes"),
        F.max("generated_at").alias("newest"),
    ).select(F.lit("customer").alias("subject_type"), "*")
    eligible = product_prompts(products).select(F.col("product_id").alias("subject_id"))
    latest = latest_reply(replies.join(eligible, "subject_id", "left_semi"), "product")
    items = latest.agg(
        F.count(F.lit(1)).alias("subjects"),
        F.count_if(F.col("status") == "").alias("successes"),
        F.max("generated_at").alias("newest"),
    ).select(F.lit("product").alias("subject_type"), "*")
    both = customers.unionByName(items)
    rate = ratio(F.col("successes"), F.col("subjects"))
    errors = F.col("subjects") - F.col("successes")
    return both.select(
        "subject_type",
        F.col("subjects").cast("bigint").alias("subjects"),
        F.col("successes").cast("bigint").alias("successes"),
        errors.cast("bigint").alias("errors"),
        rate.alias("success_rate"),
        F.col("newest").alias("newest_generated_at"),
        F.when(rate > HEALTHY_RATE, F.lit("healthy")).when(rate >= INVESTIGATE_RATE, F.lit("investigate"))
        .otherwise(F.lit("halt")).alias("health"),
        (errors > F.col("subjects") * F.lit(HOLD_ERROR_SHARE)).alias("hold_publication"),
    )


def enrichment_retry_targets(cust_prompts: DataFrame, prod_prompts: DataFrame, replies: DataFrame) -> DataFrame:
    """Eligible subjects whose newest reply failed, with the prompt that regenerates them.

    Customers fail on a non-empty status (NULL is success); products on any
    status other than exactly empty (NULL fails). Never-called subjects are
    not listed.
    """
    out = []
    for kind, prompts, key in (("customer", cust_prompts, "customer_id"), ("product", prod_prompts, "product_id")):
        latest = latest_reply(replies, kind).select("subject_id", "status", "generated_at")
        failed = F.coalesce(F.col("status"), F.lit("")) != "" if kind == "customer" else (
            F.col("status").isNull() | (F.col("status") != ""))
        targets = prompts.select(F.col(key).alias("subject_id"), "prompt").join(latest, "subject_id").where(failed)
        out.append(targets.select(
            F.lit(kind).alias("subject_type"), "subject_id", "prompt",
            F.col("status").alias("last_status"), F.col("generated_at").alias("last_generated_at"),
        ))
    return out[0].unionByName(out[1])


# Model calls ----------------------------------------------------------------

ModelClient = Callable[..., list[tuple[str | None, str]]]
"""A text model, called as ``client(keys, prompts, temperature=..., max_tokens=...)``. The keys label the
requests. It returns ``(raw_text, status)`` per prompt, where an empty status means success and anything
else is the error text."""


def generate_text(prompts: DataFrame, client_factory: Callable[[], ModelClient], key: str,
                  parallel: int = 10, chunk: int = 1000, now=None, temperature: float = DEFAULT_TEMPERATURE,
                  max_tokens: int = DEFAULT_MAX_TOKENS, label: str | None = None) -> DataFrame:
    """Call the model on every prompt in bounded concurrent chunks.

    ``label`` names a further column to return with each reply.

    Prompts are spread over ``parallel`` tasks, which bounds the number of
    concurrent callers; each task builds one client and sends ``chunk``
    prompts per call. A failing call becomes an error status on its rows
    instead of failing the job. Calls are side effects: write the result
    before anything else reads it, since a retried task calls again.
    """
    kept = [key, label] if label else [key]
    out_schema = StructType([
        *[StructField(c, StringType()) for c in kept],
        StructField("prompt", StringType()),
        StructField("raw_text", StringType()),
        StructField("status", StringType()),
        StructField("generated_at", TimestampType()),
    ])
    stamp = now
    # Ship the model-call code and the client's own module with the task, so
    # workers need not have either installed.
    import sys

    from pyspark import cloudpickle

    for module in {__name__, getattr(client_factory, "__module__", None)} - {None, "builtins"}:
        if module in sys.modules:
            cloudpickle.register_pickle_by_value(sys.modules[module])

    def call(batches):
        client = client_factory()
        for pdf in batches:
            for start in range(0, len(pdf), chunk):
                part = pdf.iloc[start:start + chunk]
                prompts_list = part["prompt"].tolist()
                try:
                    answers = client(part[key].tolist(), prompts_list, temperature=temperature, max_tokens=max_tokens)
                except Exception as exc:  # the model failed for the whole chunk
                    answers = [(None, f"{type(exc).__name__}: {exc}")] * len(prompts_list)
                when = pd.Timestamp.now(tz="UTC").tz_localize(None) if stamp is None else pd.Timestamp(stamp)
                yield pd.DataFrame({
                    **{c: part[c].tolist() for c in kept},
                    "prompt": prompts_list,
                    "raw_text": [a[0] for a in answers],
                    "status": [a[1] for a in answers],
                    "generated_at": [when] * len(prompts_list),
                })

    return prompts.select(*kept, "prompt").repartition(parallel, key).mapInPandas(call, out_schema)


def retry_failed(targets: DataFrame, replies: DataFrame, client_factory: Callable[[], ModelClient], path: str,
                 parallel: int = 10, now=None) -> DataFrame:
    """Call the model again for the failed subjects only, and return the old replies with the new ones.

    New replies are written to ``path``, a new folder, before anything reads
    them. They are later than all old ones, so each subject's newest reply
    counts, and a second retry calls only those that failed again.
    """
    last = replies.agg(F.coalesce(F.max("reply_id"), F.lit(0)).alias("id"), F.max("generated_at").alias("at")).first()
    todo = targets.select(F.to_json(F.struct("subject_type", "subject_id")).alias("subject"), "subject_id", "prompt")
    made = generate_text(todo, client_factory, "subject_id", parallel=parallel, now=now, label="subject")
    subject = F.from_json("subject", "subject_type string, subject_id string")
    made.select(
        (F.lit(last["id"] + 1) + F.monotonically_increasing_id()).cast("bigint").alias("reply_id"),
        subject["subject_type"].alias("subject_type"), "subject_id", "prompt", "raw_text", "status",
        F.greatest("generated_at", F.lit(last["at"]).cast("timestamp") + F.expr("INTERVAL 1 MICROSECOND")).alias("generated_at"),
    ).write.parquet(path)
    new = replies.sparkSession.read.parquet(path)
    return replies.select(new.columns).unionByName(new)


def latest_replies(cust_prompts: DataFrame, prod_prompts: DataFrame, replies: DataFrame, targets: DataFrame) -> DataFrame:
    """Each eligible subject's newest reply, how many it has had, and whether it was among the ``targets`` of a retry."""
    eligible = (cust_prompts.select(F.lit("customer").alias("subject_type"), F.col("customer_id").alias("subject_id"))
                .unionByName(prod_prompts.select(F.lit("product").alias("subject_type"), F.col("product_id").alias("subject_id"))))
    subject = ["subject_type", "subject_id"]
    newest = F.max(F.struct("generated_at", "reply_id", "raw_text", "status")).alias("newest")
    latest = replies.groupBy(*subject).agg(newest, F.count("*").alias("calls"))
    retried = targets.select(*subject, F.lit(True).alias("retried"))
    return (eligible.join(latest, subject).join(retried, subject, "left")
            .select(*subject, "newest.raw_text", "newest.status", "calls", F.coalesce("retried", F.lit(False)).alias("retried")))
