"""Reports over numbered legs and trip tables.

Inputs are the long forms produced by the trip jobs (``numbered_legs`` with
``trip_no``, ``seq`` and the previous leg's ``prev_departure`` /
``prev_destination``), so every report sees all kept legs, including those a
wide trip row cannot show.  All aggregates combine map-side; distinct counts
use Spark's expand-based distinct aggregation rather than collected sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripfold.functions.flights import canonical_code, carrier
from tripfold.operators.intervals import with_overlap_count, with_overlap_count_per_group
from tripfold.operators.skew import CROWDED, crowded_counters, split_by_counters

KEY = ["PaxName", "BookingRef"]


def clean_airport(c: Column | str) -> Column:
    """Trim spaces and upper-case; NULL or empty becomes NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nullif(F.upper(F.trim(c)), F.lit(""))


def _key_struct(key=KEY) -> Column:
    return F.struct(*[F.col(k) for k in key])


def passenger_trip_summary(legs: DataFrame, key=KEY) -> DataFrame:
    sides = legs.select(*key, "trip_no", "departure",
                        F.explode(F.array(F.struct(F.lit(0).alias("side"), F.col("origin").alias("a")),
                                          F.struct(F.lit(1).alias("side"),
                                                   F.col("destination").alias("a")))).alias("s"))
    return sides.groupBy(*key).agg(
        F.max("trip_no").alias("trips"),
        F.count(F.when(F.col("s.side") == 0, F.lit(1))).alias("legs"),
        F.min("departure").alias("first_departure"),
        F.max("departure").alias("last_departure"),
        F.count_distinct(F.col("s.a")).alias("airports"))


def trip_stats(legs: DataFrame, key=KEY, header: tuple[str, ...] = ()) -> DataFrame:
    """One row per (key, trip_no): legs, first (seq 1) and last departure, first
    origin, last destination, earliest/latest departure, header (first
    non-NULL in leg order)."""
    seq = F.col("seq")
    return legs.groupBy(*key, "trip_no").agg(
        F.count(F.lit(1)).alias("legs"),
        F.min_by("departure", seq).alias("first_departure"),
        F.max_by("departure", seq).alias("last_departure"),
        F.min("departure").alias("earliest"),
        F.max("departure").alias("latest"),
        F.min_by("origin", seq).alias("first_origin"),
        F.max_by("destination", seq).alias("last_destination"),
        *[F.min_by(c, F.when(F.col(c).isNotNull(), seq)).alias(c) for c in header])


def slot_leg_count(trips: DataFrame, flights: list[str]) -> Column:
    """Non-NULL flight slots of a wide trip row."""
    return sum((F.col(c).isNotNull().cast("int") for c in flights), F.lit(0))


def leg_gap_distribution(legs: DataFrame, key=KEY) -> DataFrame:
    cur, prev = F.col("departure"), F.col("prev_departure")

    def upto(hours: int) -> Column:
        return cur <= prev + F.make_dt_interval(F.lit(0), F.lit(hours))

    bucket = (F.when(cur < prev, "backward").when(cur == prev, "zero")
               .when(upto(6), "0-6h").when(upto(24), "6-24h").when(upto(36), "24-36h")
               .when(upto(48), "36-48h").when(upto(24 * 7), "48h-7d").otherwise("over_7d"))
    gaps = legs.where(prev.isNotNull()).select(bucket.alias("bucket"), _key_struct(key).alias("k"))
    return gaps.groupBy("bucket").agg(F.count(F.lit(1)).alias("gaps"),
                                      F.count_distinct("k").alias("keys"))


def routes(legs: DataFrame) -> DataFrame:
    """Legs with cleaned airports, NULL/empty airports left out."""
    return (legs.withColumn("origin", clean_airport("origin"))
                .withColumn("destination", clean_airport("destination"))
                .where(F.col("origin").isNotNull() & F.col("destination").isNotNull()))


def route_leg_counts(legs: DataFrame, key=KEY) -> DataFrame:
    return routes(legs).groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("legs"),
        F.count_distinct(_key_struct(key)).alias("passengers"),
        F.min("departure").alias("first_departure"),
        F.max("departure").alias("last_departure"))


def top_routes_by_month(legs: DataFrame, n: int = 10) -> DataFrame:
    per = (routes(legs).withColumn("month", F.date_format("departure", "yyyy-MM"))
                       .groupBy("month", "origin", "destination").agg(F.count(F.lit(1)).alias("legs")))
    w = Window.partitionBy("month").orderBy(F.col("legs").desc(), "origin", "destination")
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
               .select("month", "rank", "origin", "destination", "legs"))


def carrier_month(legs: DataFrame) -> DataFrame:
    return legs.select(*KEY, carrier("flight").alias("carrier"),
                       F.date_format("departure", "yyyy-MM").alias("month"))


def carrier_month_volume(legs: DataFrame, key=KEY) -> DataFrame:
    return carrier_month(legs).groupBy("carrier", "month").agg(
        F.count(F.lit(1)).alias("legs"), F.count_distinct(_key_struct(key)).alias("passengers"))


def approx_distinct_passengers(legs: DataFrame, key=KEY, lg_size: int = 14) -> DataFrame:
    """Estimated passengers per (carrier, month); the sketch keeps small groups
    exactly and errs by about 0.8 % (2 ** (-lg_size / 2)) on large ones."""
    passenger = F.to_json(_key_struct(key))  # leaves out null parts by name, so they stay distinct
    return carrier_month(legs).groupBy("carrier", "month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(passenger, lg_size)).alias("passengers_approx"))


def client_trip_volume(trips: DataFrame, flights: list[str], key=KEY) -> DataFrame:
    return trips.select(
        *key, clean_airport("ClientCode").alias("client"),
        F.year("DepartureDateLocal1").alias("year"),
        slot_leg_count(trips, flights).alias("_legs")).groupBy("client", "year").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("_legs").cast("long").alias("legs"),
        F.count_distinct(_key_struct(key)).alias("travellers"))


def trip_duration_by_journey_type(legs: DataFrame, key=KEY) -> DataFrame:
    t = trip_stats(legs, key, header=("JourneyType",))
    t = t.withColumn("minutes", F.timestamp_diff("MINUTE", F.col("earliest"), F.col("latest")))
    return t.groupBy(F.col("JourneyType").alias("journey_type")).agg(
        F.count(F.lit(1)).alias("trips"), F.min("minutes").alias("min_minutes"),
        F.max("minutes").alias("max_minutes"), F.avg("minutes").alias("avg_minutes"),
        F.avg("legs").alias("avg_legs"))


def connections(legs: DataFrame) -> DataFrame:
    """Consecutive legs of one trip where the first lands where the second
    leaves (trimmed, upper-cased, non-NULL), with the minutes between them."""
    here = F.upper(F.trim("origin"))
    there = F.upper(F.trim("prev_destination"))
    return (legs.where((F.col("seq") > 1) & here.isNotNull() & (here == there))
                .select(here.alias("airport"),
                        F.timestamp_diff("MINUTE", F.col("prev_departure"),
                                        F.col("departure")).alias("minutes")))


def connection_time_by_airport(legs: DataFrame) -> DataFrame:
    """Exact median as the ceil(k/2)-th smallest value (discrete percentile,
    kept as a value -> count map, bounded by the distinct minute values)."""
    return connections(legs).groupBy("airport").agg(
        F.count(F.lit(1)).alias("connections"),
        F.min("minutes").alias("min_minutes"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY minutes)").cast("long")
         .alias("median_minutes"),
        F.max("minutes").alias("max_minutes"))


def approx_connection_quantiles(legs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna style sketch per airport (``percentile_approx``);
    rank error is at most k / accuracy."""
    return connections(legs).groupBy("airport").agg(
        F.count(F.lit(1)).alias("connections"),
        F.percentile_approx("minutes", [0.5, 0.9], accuracy).alias("_q")).select(
        "airport", "connections", F.col("_q")[0].cast("long").alias("p50_minutes"),
        F.col("_q")[1].cast("long").alias("p90_minutes"))


def heavy_routes(legs: DataFrame, share: float = 0.01) -> DataFrame:
    """Airport pairs with at least ``share`` of all legs.  Counts combine
    map-side into one row per pair; the total is a scalar subquery over those
    rows.  The counts are exact, which satisfies any error bound."""
    per = routes(legs).groupBy("origin", "destination").agg(F.count(F.lit(1)).alias("legs_approx"))
    total = per.select(F.sum("legs_approx")).scalar()
    return per.where(F.col("legs_approx") >= F.lit(share) * total)


def legs_past_cap(legs: DataFrame, cap: int = 7, key=KEY) -> DataFrame:
    t = trip_stats(legs, key)
    return (t.where(F.col("legs") > cap)
             .select(*key, "first_departure", "legs", (F.col("legs") - cap).alias("lost")))


def broken_chains(legs: DataFrame, key=KEY) -> DataFrame:
    return (legs.where((F.col("seq") > 1) & ~F.col("origin").eqNullSafe(F.col("prev_destination")))
                .select(*key, "departure", "seq", F.col("prev_destination").alias("previous_destination"),
                        "origin"))


def backward_steps(legs: DataFrame, key=KEY) -> DataFrame:
    return (legs.where(F.col("departure") < F.col("prev_departure"))
                .select(*key, "slot", "departure", F.col("prev_departure").alias("previous_departure"),
                        F.timestamp_diff("MINUTE", F.col("departure"), F.col("prev_departure"))
                         .alias("minutes_back")))


def header_conflicts(legs: DataFrame, columns=("ClientCode", "Airline", "JourneyType"),
                     key=KEY) -> DataFrame:
    values = legs.select(*key, "trip_no", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])))
    conflicts = (values.where(F.col("value").isNotNull())
                       .groupBy(*key, "trip_no", "column")
                       .agg(F.array_sort(F.collect_set("value")).alias("header_values"))
                       .where(F.size("header_values") >= 2))
    stats = trip_stats(legs, key).select(*[F.col(k).alias(f"_t_{k}") for k in key],
                                         F.col("trip_no").alias("_t_trip"),
                                         "first_departure", "legs")
    cond = [conflicts[k].eqNullSafe(stats[f"_t_{k}"]) for k in key]
    cond.append(conflicts["trip_no"] == stats["_t_trip"])
    return conflicts.join(stats, on=cond).select(*key, "first_departure", "column",
                                                 "header_values", "legs")


def origin_destination_trips(legs: DataFrame, key=KEY) -> DataFrame:
    t = trip_stats(legs, key).select(clean_airport("first_origin").alias("origin"),
                                     clean_airport("last_destination").alias("final_destination"))
    back = F.coalesce(F.col("origin") == F.col("final_destination"), F.lit(False))
    return t.groupBy("origin", "final_destination").agg(
        F.count(F.lit(1)).alias("trips"), F.sum(back.cast("long")).alias("returns"))


def return_trip_pairs(legs: DataFrame, key=KEY) -> DataFrame:
    """Trip k and k+1 of a key are met by an equi-join on (key, trip number),
    not a per-key window, so a key with very many trips is spread out."""
    t = trip_stats(legs, key).select(*key, "trip_no", "first_departure",
                                     clean_airport("first_origin").alias("o"),
                                     clean_airport("last_destination").alias("d"))
    nxt = t.select(*[F.col(k).alias(f"_n_{k}") for k in key], (F.col("trip_no") - 1).alias("_n_prev"),
                   F.col("first_departure").alias("return_departure"),
                   F.col("o").alias("_n_o"), F.col("d").alias("_n_d"))
    cond = [t[k].eqNullSafe(nxt[f"_n_{k}"]) for k in key] + [t["trip_no"] == nxt["_n_prev"]]
    pairs = t.join(nxt, on=cond)
    pairs = pairs.where(F.col("o").isNotNull() & F.col("d").isNotNull()
                        & (F.col("_n_o") == F.col("d")) & (F.col("_n_d") == F.col("o")))
    return pairs.select(*key, F.col("first_departure").alias("outbound_departure"),
                        "return_departure", F.col("o").alias("origin"), F.col("d").alias("destination"),
                        F.datediff(F.to_date("return_departure"), F.to_date("first_departure"))
                         .alias("days_away"))


def top_travellers(legs: DataFrame, n: int = 20, key=KEY) -> DataFrame:
    per = legs.groupBy(*key).agg(F.count(F.lit(1)).alias("legs"), F.max("trip_no").alias("trips"))
    order = [F.col("legs").desc(), F.col("BookingRef").asc_nulls_first(),
             F.col("PaxName").asc_nulls_first()]
    top = per.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *key, "legs", "trips")


def overlapping_trips(legs: DataFrame, key=KEY, crowded: int = CROWDED) -> DataFrame:
    """Trips during which the same passenger name is on another trip too, with
    how many others and how many of them are on a different booking.

    Trips meet by passenger; those of names with more than ``crowded`` legs are spread."""
    name, booking = key
    legs = legs.withColumn("passenger", canonical_code(name)).where("passenger != ''")
    full = crowded_counters(legs, ["passenger"], crowded)
    trips = trip_stats(legs, key).select(*key, "trip_no", "first_departure", "last_departure",
                                         canonical_code(name).alias("passenger"))
    few, many = split_by_counters(trips, ["passenger"], full)
    few = few.repartition("passenger")
    for scope, count in ((["passenger"], "overlaps"), (["passenger", booking], "on_booking")):
        few = with_overlap_count_per_group(few, scope, "first_departure", "last_departure", count)
        many = with_overlap_count(many, scope, "first_departure", "last_departure", count)
    return few.unionAll(many).where("overlaps > 0").select(
        *key, "trip_no", "first_departure", "last_departure", "overlaps",
        (F.col("overlaps") - F.col("on_booking")).alias("other_bookings"))
