"""Exchange rates: payload validation, the rate dimension and USD conversion.

Each exchange-rate response is one JSON payload
``{"date": ..., "base": ..., "rates": {currency: rate, ...}}``. Payloads are
parsed as VARIANT, which keeps decimal digits exactly (a JSON string to
``map<string,string>`` would round long numbers through a double).

Loading rules:

* payloads apply in ``fetched_at`` order; the last accepted payload of a
  ``(rate_date, src_currency)`` slice defines that slice in full, so
  currencies it omits disappear and an empty ``rates`` empties the slice;
* ``rate_date`` is the payload's ``date`` when it is a real yyyy-MM-dd date,
  else the run's ``proc_date``;
* codes are cut to three characters and upper-cased;
* a payload is rejected, changing nothing, when it is NULL or not a JSON
  object, has no ``base``, holds a rate that is neither a JSON number nor
  numeric text (or does not fit ``decimal(18,8)``), or names a currency
  twice after normalizing.

Scale: the rate table grows with days x bases x currencies, never with the
sales, so conversions join it as a small Parquet table that the planner
broadcasts by its file size (``spark.sql.autoBroadcastJoinThreshold``) and
falls back to a shuffle join beyond that size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import currency_code, to_iso_date, usd_amount
from tidewater.functions.money import AMOUNT_TYPE, RATE_TYPE
from tidewater.operators import assert_constraints
from tidewater.session import list_names, new_work_dir, use_utc
from tidewater.sources import read_source_table, register_table, replace_rows

RATE_COLUMNS = ("rate_date", "src_currency", "dst_currency", "rate")
RATE_KEY = ("rate_date", "src_currency", "dst_currency")
RATES_DDL = "rate_date date, src_currency string, dst_currency string, rate decimal(18,8)"
RATES_TABLE = "dw.dim_currency_rate"
REJECTED_TABLE = "dw.rejected_rate_payloads"
REJECTED_DDL = "proc_date date, fetched_at timestamp, payload string, reason string"
NUMERIC_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def normalize_base(base: str) -> str:
    """A quote base as stored: first three characters, upper case."""
    return base[:3].upper()


def _variant() -> Column:
    return F.try_parse_json(F.col("payload"))


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _rate_value(x: Column) -> Column:
    """decimal(18,8) of a JSON number or numeric text, rounded half up; else NULL."""
    kind = F.schema_of_variant(x)
    is_number = kind.isin(*NUMBER_TYPES) | kind.startswith("DECIMAL")
    text = F.try_variant_get(x, "$", "string")
    return (
        F.when(is_number, F.try_variant_get(x, "$", RATE_TYPE))
        .when((kind == "STRING") & text.rlike(NUMERIC_TEXT), F.btrim(text).try_cast(RATE_TYPE))
    )


def _names_twice(v: Column) -> Column:
    """Does a payload that is no variant name a currency more than once?"""
    names = F.map_keys(F.from_json("payload", "rates map<string,string>")["rates"])
    return F.coalesce(v.isNull() & (F.size(F.array_distinct(names)) < F.size(names)), F.lit(False))


def flatten_rate_payloads(payloads: DataFrame) -> DataFrame:
    """One row per member of ``rates`` of every payload that is a JSON object.

    Texts are raw: case and spacing kept; ``rate_text`` is the member value
    as JSON text with every digit of the payload. A currency named twice gives
    a row for each time.
    """
    v = _variant()
    # a variant can't hold a name twice, so such payloads are read member by member
    members = F.from_json("payload", "date string, base string, rates map<string,variant>")
    whole = _is_object(v)
    rates = F.when(whole, F.try_variant_get(v, "$.rates", "map<string,variant>")).otherwise(members["rates"])
    kind = F.schema_of_variant("_value")
    is_number = kind.isin(*NUMBER_TYPES) | kind.startswith("DECIMAL")
    member = F.concat(F.lit(r'"\Q'), F.col("currency_text"), F.lit(r'\E"\s*:\s*("(?:[^"\\]|\\.)*"|[^\s,}]+)'))
    earlier = F.filter(F.slice(F.map_keys("_rates"), 1, F.col("_at")), lambda name: name == F.col("currency_text"))
    written = F.try_element_at(F.regexp_extract_all("payload", member, F.lit(1)), F.size(earlier) + 1)
    return (
        payloads.where(whole | _names_twice(v))
        .select(
            "proc_date",
            "fetched_at",
            F.when(whole, F.try_variant_get(v, "$.date", "string")).otherwise(members["date"]).alias("date_text"),
            F.when(whole, F.try_variant_get(v, "$.base", "string")).otherwise(members["base"]).alias("base_text"),
            "payload",
            rates.alias("_rates"),
        )
        .select("*", F.posexplode("_rates").alias("_at", "currency_text", "_value"))
        .select(
            "proc_date", "fetched_at", "date_text", "base_text", "currency_text",
            # a variant forgets how a number was written, so its text is taken from the payload
            F.coalesce(F.when(is_number, F.nullif(written, F.lit(""))), F.to_json("_value")).alias("rate_text"),
        )
    )


def validate_rate_payloads(payloads: DataFrame) -> DataFrame:
    """Every payload with ``reason`` (NULL when accepted), slice key and rates.

    ``entries`` is an array of ``(dst_currency, rate)`` for accepted payloads.
    """
    v = _variant()
    members = F.from_json("payload", "base string, date string")
    repeated = _names_twice(v) & members["base"].isNotNull()
    base = F.when(repeated, members["base"]).otherwise(F.try_variant_get(v, "$.base", "string"))
    date_text = F.when(repeated, members["date"]).otherwise(F.try_variant_get(v, "$.date", "string"))
    rates_any = F.try_variant_get(v, "$.rates", "variant")
    rates_present = rates_any.isNotNull() & ~F.coalesce(F.is_variant_null(rates_any), F.lit(False))
    rates = F.try_variant_get(v, "$.rates", "map<string,variant>")
    rates_map = F.coalesce(rates, F.create_map().cast("map<string,variant>"))
    bad_value = F.exists(F.map_values(rates_map), lambda x: _rate_value(x).isNull())
    codes = F.transform(F.map_keys(rates_map), lambda k: currency_code(k))
    duplicated = F.size(F.array_distinct(codes)) < F.size(codes)
    reason = (
        F.when(repeated, "duplicate_currency")
        .when(~_is_object(v), "invalid_json")
        .when(base.isNull(), "missing_base")
        .when(rates_present & rates.isNull(), "bad_rate")
        .when(bad_value, "bad_rate")
        .when(duplicated, "duplicate_currency")
    )
    entries = F.transform(
        F.map_entries(rates_map),
        lambda e: F.struct(currency_code(e["key"]).alias("dst_currency"), _rate_value(e["value"]).alias("rate")),
    )
    rate_date = F.coalesce(to_iso_date(date_text), F.col("proc_date"))
    return payloads.select(
        "proc_date",
        "fetched_at",
        "payload",
        reason.alias("reason"),
        rate_date.alias("rate_date"),
        currency_code(base).alias("src_currency"),
        entries.alias("entries"),
    )


def rejected_rate_payloads(validated: DataFrame) -> DataFrame:
    """Quarantine rows: ``proc_date, fetched_at, payload, reason``."""
    return validated.where(F.col("reason").isNotNull()).select("proc_date", "fetched_at", "payload", "reason")


def late_rate_payloads(payloads: DataFrame, days: int = 1) -> DataFrame:
    """Per base, payloads fetched more than ``days`` days after their rate date, and the longest lag.

    Repeated and rejected payloads count too; those without a readable base share one row with a NULL base.
    """
    lag = F.date_diff(F.to_date("fetched_at"), "rate_date")
    return (
        validate_rate_payloads(payloads)
        .groupBy(F.col("src_currency").alias("base"))
        .agg(
            F.count(F.lit(1)).alias("n_payloads"),
            F.count_if(lag > days).cast("bigint").alias("n_late"),
            F.max(lag).alias("max_lag_days"),
        )
    )


def slice_rates(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Final rates of each touched slice, and the touched slices themselves.

    The latest accepted payload per slice wins (ties broken by payload text
    so reruns agree). A winner with no rates yields no rows but its slice is
    still touched, so the load empties it.
    """
    accepted = validated.where(F.col("reason").isNull())
    winners = accepted.groupBy("rate_date", "src_currency").agg(
        F.max_by("entries", F.struct("fetched_at", "payload")).alias("entries")
    )
    rows = winners.select("rate_date", "src_currency", F.explode("entries").alias("e")).select(
        "rate_date", "src_currency", F.col("e.dst_currency").alias("dst_currency"), F.col("e.rate").alias("rate")
    )
    return rows, winners.select("rate_date", "src_currency")


def load_rates(spark: SparkSession, payloads: DataFrame, root: str) -> DataFrame:
    """Load payloads into the rate table under ``root``; returns the table.

    Payloads are validated before any slice is touched; rejected ones go to
    the quarantine table. Only touched slices change: the new table is the
    old one without them plus their new rows, checked for key and NOT NULL
    before it replaces the old one, so a failed load leaves the old rates
    intact. The table is small and bounded (days x bases x currencies), so it
    is stored unpartitioned and rewritten whole rather than as many tiny
    per-day files.
    """
    use_utc(spark)
    rates_path, rejected_path = f"{root}/dw/dim_currency_rate", f"{root}/dw/rejected_rate_payloads"
    validated = validate_rate_payloads(payloads)

    rejected = rejected_rate_payloads(validated)
    seen = payloads.select("fetched_at", "payload")
    rejected_before = read_rejected(spark, rejected_path)
    same = [rejected_before[c].eqNullSafe(seen[c]) for c in ("fetched_at", "payload")]  # a payload may be NULL
    earlier = rejected_before.join(seen, same, "left_anti")
    replace_rows(spark, earlier.unionByName(rejected), rejected_path)
    register_table(spark, REJECTED_TABLE, rejected_path, columns_ddl=REJECTED_DDL)

    new_rows, touched = slice_rates(validated)
    kept = read_rates(spark, rates_path).join(touched, ["rate_date", "src_currency"], "left_anti")
    result = kept.unionByName(new_rows.select(*RATE_COLUMNS))
    assert_constraints(result, RATE_KEY, RATE_COLUMNS, table=RATES_TABLE)
    replace_rows(spark, result, rates_path)
    register_table(spark, RATES_TABLE, rates_path, columns_ddl=RATES_DDL)
    return read_rates(spark, rates_path)


def read_rates(spark: SparkSession, path: str) -> DataFrame:
    """The rate table in its declared column order and types (empty if absent)."""
    if not list_names(spark, path):
        return spark.createDataFrame([], RATES_DDL)
    return spark.read.schema(RATES_DDL).parquet(path).select(*RATE_COLUMNS)


def read_rejected(spark: SparkSession, path: str) -> DataFrame:
    if not list_names(spark, path):
        return spark.createDataFrame([], REJECTED_DDL)
    return spark.read.schema(REJECTED_DDL).parquet(path)


# ----------------------------------------------------------- rate reports


def eur_cross_rates(rates: DataFrame) -> DataFrame:
    """Per day with EUR quotes, the EUR->USD rate pivoted into ``eur_to_usd``."""
    return (
        rates.where(F.col("src_currency") == "EUR")
        .groupBy("rate_date")
        .agg(F.max(F.when(F.col("dst_currency") == "USD", F.col("rate"))).alias("eur_to_usd"))
    )


def rates_for_day(rates: DataFrame, day: dt.date, base: str) -> DataFrame:
    """All quotes of one base on one day: ``dst_currency, rate``."""
    return rates.where((F.col("rate_date") == F.lit(day)) & (F.col("src_currency") == normalize_base(base))).select(
        "dst_currency", "rate"
    )


def qc_rate_count(spark: SparkSession, rates: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Rates per day over a calendar range (0 when none), plus any other loaded day."""
    calendar = spark.range(1).select(
        F.explode(F.sequence(F.lit(first_day), F.lit(last_day), F.expr("INTERVAL 1 DAY"))).alias("rate_date")
    )
    counts = rates.groupBy("rate_date").agg(F.count(F.lit(1)).alias("n_rates"))
    days = calendar.unionByName(counts.select("rate_date")).distinct()
    return days.join(counts, "rate_date", "left").select(
        "rate_date", F.coalesce("n_rates", F.lit(0)).cast("bigint").alias("n_rates")
    )


# -------------------------------------------------------------- conversion


def convert_to_usd(sales: DataFrame, rates: DataFrame, rates_base: str, ts_col: str = "sale_ts") -> DataFrame:
    """``sales`` plus ``rate_date`` (date of the sale) and ``amount_usd``.

    Rates match that exact date, never an earlier one. With base USD,
    ``amount / rate(USD->X)``; with base EUR, the euro rate directly or as a
    cross rate; USD sales keep their amount; any other base gives NULL.
    ``qty`` is not a multiplier.
    """
    base = normalize_base(rates_base)
    dated = sales.withColumn("rate_date", F.to_date(F.col(ts_col)))
    if base not in ("USD", "EUR"):
        return dated.withColumn("amount_usd", F.lit(None).cast(AMOUNT_TYPE))
    quotes = rates.where(F.col("src_currency") == base).select(
        "rate_date", F.col("dst_currency").alias("_currency"), F.col("rate").alias("_rate")
    )
    joined = dated.join(
        quotes, (dated.rate_date == quotes.rate_date) & (dated.currency_src == quotes._currency), "left"
    ).drop(quotes.rate_date)
    if base == "USD":
        amount = usd_amount(F.col("amount_src"), F.col("currency_src"), "USD", F.col("_rate"))
        return joined.withColumn("amount_usd", amount).drop("_currency", "_rate")
    cross = eur_cross_rates(rates).withColumnRenamed("rate_date", "_cross_date")
    joined = joined.join(cross, joined.rate_date == cross._cross_date, "left")
    amount = usd_amount(F.col("amount_src"), F.col("currency_src"), "EUR", F.col("_rate"), F.col("eur_to_usd"))
    return joined.withColumn("amount_usd", amount).drop("_currency", "_rate", "_cross_date", "eur_to_usd")


def conversion_report(converted: DataFrame) -> DataFrame:
    return converted.select("sale_id", "rate_date", "currency_src", "amount_src", "amount_usd")


def currency_rate_gaps(sales: DataFrame, rates: DataFrame) -> DataFrame:
    """Per day and non-USD currency, sales that no USD quote can convert.

    Sales are summed per (day, currency) first, so the anti-join only sees
    days x currencies rows.
    """
    per_day = (
        sales.where(F.col("currency_src") != "USD")
        .groupBy(F.to_date("sale_ts").alias("day"), "currency_src")
        .agg(F.count(F.lit(1)).alias("n_sales"), F.sum("amount_src").cast("decimal(38,2)").alias("amount_src_total"))
    )
    usd = rates.where(F.col("src_currency") == "USD").select(
        F.col("rate_date").alias("day"), F.col("dst_currency").alias("currency_src")
    )
    return per_day.join(usd, ["day", "currency_src"], "left_anti")


def daily_usd_revenue(converted: DataFrame) -> DataFrame:
    """Per day: sales, unconverted sales and exact USD revenue."""
    return converted.groupBy("rate_date").agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.count_if(F.col("amount_usd").isNull()).cast("bigint").alias("n_unconverted"),
        F.sum("amount_usd").cast("decimal(38,2)").alias("revenue_usd"),
    )


def approx_median_sale_usd_per_day(converted: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per day, an approximate median of converted amounts (rank error ~1/accuracy)."""
    return (
        converted.where(F.col("amount_usd").isNotNull())
        .groupBy("rate_date")
        .agg(
            F.count(F.lit(1)).alias("n_sales"),
            F.percentile_approx(F.col("amount_usd").cast("double"), 0.5, accuracy).alias("median_usd_est"),
        )
    )


def revenue_by_currency_day(converted: DataFrame) -> DataFrame:
    """Per day and sale currency: sales, source total, USD total and unconverted sales."""
    return converted.groupBy("rate_date", "currency_src").agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.sum("amount_src").cast("decimal(38,2)").alias("amount_src_total"),
        F.sum("amount_usd").cast("decimal(38,2)").alias("amount_usd_total"),
        F.count_if(F.col("amount_usd").isNull()).cast("bigint").alias("n_unconverted"),
    )


def rate_moves(rates: DataFrame) -> DataFrame:
    """Each quote with the previous loaded quote of the same pair and the relative move.

    ``prev_rate_date`` is the latest earlier day with a quote for the pair;
    ``pct_change`` = (rate / prev_rate - 1) * 100 as a double, NULL for the
    first quote of a pair. Windows are per currency pair, whose size is the
    number of days.
    """
    w = Window.partitionBy("src_currency", "dst_currency").orderBy("rate_date")
    prev_rate = F.lag("rate").over(w)
    return rates.select(
        "rate_date",
        "src_currency",
        "dst_currency",
        "rate",
        F.lag("rate_date").over(w).alias("prev_rate_date"),
        prev_rate.alias("prev_rate"),
        ((F.col("rate").cast("double") / prev_rate.cast("double") - 1) * 100).alias("pct_change"),
    )


# --------------------------------------------------- runs over a table folder


def _loaded_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_rates(spark, read_source_table(spark, tables_dir, "fx_payloads"), new_work_dir(spark, "rates"))


def _converted(spark: SparkSession, tables_dir: str, base: str) -> DataFrame:
    rates = _loaded_rates(spark, tables_dir)
    fact = read_source_table(spark, tables_dir, "fact_sales_prior")
    return convert_to_usd(fact, rates, base)


def run_flatten_rate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return flatten_rate_payloads(read_source_table(spark, tables_dir, "fx_payloads"))


def run_load_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _loaded_rates(spark, tables_dir)


def run_rejected_rate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "rates")
    load_rates(spark, read_source_table(spark, tables_dir, "fx_payloads"), root)
    return read_rejected(spark, f"{root}/dw/rejected_rate_payloads")


def run_eur_cross_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eur_cross_rates(_loaded_rates(spark, tables_dir))


def run_rates_for_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates_for_day(_loaded_rates(spark, tables_dir), dt.date(2025, 10, 15), "EUR")


def run_qc_rate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qc_rate_count(spark, _loaded_rates(spark, tables_dir), dt.date(2025, 9, 1), dt.date(2025, 11, 29))


def run_currency_rate_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    rates = _loaded_rates(spark, tables_dir)
    return currency_rate_gaps(read_source_table(spark, tables_dir, "fact_sales_prior"), rates)


def run_convert_to_usd_usd_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conversion_report(_converted(spark, tables_dir, "USD"))


def run_convert_to_usd_eur_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conversion_report(_converted(spark, tables_dir, "EUR"))


def run_daily_usd_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_usd_revenue(_converted(spark, tables_dir, "USD"))


def run_approx_median_sale_usd_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_median_sale_usd_per_day(_converted(spark, tables_dir, "USD"))


def run_revenue_by_currency_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_by_currency_day(_converted(spark, tables_dir, "USD"))


def run_rate_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rate_moves(_loaded_rates(spark, tables_dir))


def run_late_rate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return late_rate_payloads(read_source_table(spark, tables_dir, "fx_payloads"))
