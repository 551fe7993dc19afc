"""Client portfolio analytics supporting the top-ten report: totals, concentration and trends."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    last_day,
    least,
    lit,
    when,
)

from ledgerflow.functions.dates import get_snapshot_dates
from ledgerflow.functions.logic import first_matching_label, explode_records, record
from ledgerflow.functions.money import WIDE_MONEY, sum_money, percent_of
from ledgerflow.operators.portfolio import (
    BRANCH_CUTOFF,
    KPIS,
    PORTFOLIO_KEYS,
    active_branches,
    is_active,
    reportable_balances,
)
from ledgerflow.scaling.joins import broadcast_if_small, join_null_safe, lookup_join
from ledgerflow.scaling.ranking import TOP_N, descending_sort_keys, top_n
from ledgerflow.scaling.running import OrderedGroups, running_sum
from ledgerflow.scaling.scratch import materialize


def kpi_sums() -> list[Column]:
    """Return one sum of ``c_summ`` per KPI, aliased to the lowercase KPI name."""
    return [
        sum_money("c_summ", where=col("kpi") == kpi).alias(kpi.lower()) for kpi in KPIS
    ]


def bank_wide_top_clients(
    balances: DataFrame, clients: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Return the top ``n`` clients by share of the bank-wide total, per report date and KPI.

    The ranking and the totals share one scan and shuffle. Branch counts (a second scan) and name
    lookups are limited to the top clients.
    """
    group_keys = ["date_report", "kpi"]
    client_keys = [*group_keys, "client_id"]
    reportable = reportable_balances(balances)
    client_totals = reportable.groupBy(*client_keys).agg(
        sum_money("c_summ").alias("sum_rev")
    )
    # Sort null client IDs last; filtering them out before ranking would prevent scan reuse.
    is_null_client = col("client_id").isNull()
    sort_keys = [
        is_null_client,
        *descending_sort_keys(col("sum_rev")),
        asc("client_id"),
    ]
    ranked = top_n(client_totals, group_keys, sort_keys, n).filter(~is_null_client)
    bank_totals = client_totals.groupBy(*group_keys).agg(
        sum_money("sum_rev").alias("total")
    )
    top_clients = materialize(ranked.join(bank_totals, group_keys), "ranking")

    top_ids = top_clients.rows.select("client_id").distinct()
    names = clients.join(
        broadcast_if_small(top_ids, top_clients.count), "client_id", "left_semi"
    )
    branch_counts = (
        lookup_join(
            reportable,
            top_ids,
            ["client_id"],
            "left_semi",
            dimension_rows=top_clients.count,
        )
        .groupBy(*client_keys)
        .agg(count_distinct("tb_id").alias("branches"))
    )
    share = percent_of(col("sum_rev"), col("total")).alias("pers")
    return (
        top_clients.rows.join(branch_counts, client_keys)
        .join(names, "client_id", "left")
        .select(
            *group_keys, "rnk", "client_id", "client_name", "branches", "sum_rev", share
        )
    )


def rank_changes(
    balances: DataFrame, start: date, end: date, n: int = TOP_N
) -> DataFrame:
    """Return month-over-month rank changes in each branch's top ``n``, per month end in a range."""
    date_col = col("date_report")
    rank = col("rnk")
    prev_rank = col("rnk_last")
    prev_month_end = get_snapshot_dates(lit(start))["M"]
    month_end_balances = balances.filter(
        date_col.between(prev_month_end, end)
        & (date_col == last_day(date_col))
        & col("tb_id").isNotNull()
    )
    sort_keys = [*descending_sort_keys(col("c_summ")), asc("client_id")]
    rankings = top_n(_client_sums(month_end_balances), PORTFOLIO_KEYS, sort_keys, n)
    null_rank = lit(None).cast("int")
    current_and_next_month = explode_records(
        [
            record(date_report=date_col, rnk=rank, rnk_last=null_rank),
            record(
                date_report=last_day(date_add(date_col, 1)),
                rnk=null_rank,
                rnk_last=rank,
            ),
        ]
    )
    rank_change = first_matching_label(
        {
            "entered": prev_rank.isNull(),
            "left": rank.isNull(),
            "up": rank < prev_rank,
            "down": rank > prev_rank,
        },
        otherwise="same",
    )
    return (
        rankings.select("kpi", "tb_id", "client_id", current_and_next_month)
        .filter(date_col.between(start, end))
        .groupBy(*PORTFOLIO_KEYS, "client_id")
        .agg(F.max(rank).alias("rnk"), F.max(prev_rank).alias("rnk_last"))
        .withColumn("move", rank_change)
    )


def concentration(balances: DataFrame) -> DataFrame:
    """Compute concentration metrics per portfolio, over clients with a positive total balance.

    ``hhi`` is the Herfindahl-Hirschman index, the sum of all squared shares.
    """
    amount = col("c_summ")
    client_totals = _client_sums(balances).filter(amount > 0)
    portfolio_stats = client_totals.groupBy(*PORTFOLIO_KEYS).agg(
        count("*").alias("n_clients"),
        sum_money(amount).alias("total"),
        F.max(amount).alias("top1"),
        F.sum(F.pow(amount, 2)).alias("squares"),
    )
    top_clients = top_n(
        client_totals, PORTFOLIO_KEYS, descending_sort_keys(amount), TOP_N
    )
    top10_totals = top_clients.groupBy(*PORTFOLIO_KEYS).agg(
        sum_money(amount).alias("top10")
    )
    total = col("total").cast("double")
    return join_null_safe(
        portfolio_stats, top10_totals, PORTFOLIO_KEYS, "inner"
    ).select(
        *PORTFOLIO_KEYS,
        "n_clients",
        "total",
        (col("top1") / total).alias("top1_share"),
        (col("top10") / total).alias("top10_share"),
        least(col("squares") / F.pow(total, 2), lit(1.0)).alias("hhi"),
    )


def client_dynamics(balances: DataFrame, report_date: date) -> DataFrame:
    """Compare each client's balances with those at the previous month, quarter and year end."""
    date_col = col("date_report")
    snapshot_dates = get_snapshot_dates(lit(report_date))
    prior_dates = {label.lower(): snapshot_dates[label] for label in ("M", "Q", "Y")}
    prior_sums = [
        sum_money("c_summ", where=date_col == prior_date).alias(f"c_sum_{suffix}")
        for suffix, prior_date in prior_dates.items()
    ]
    changes = {
        f"change_{suffix}": (col("c_sum") - col(f"c_sum_{suffix}")).cast(WIDE_MONEY)
        for suffix in prior_dates
    }
    return (
        client_balances(balances)
        .filter(date_col.isin(report_date, *prior_dates.values()))
        .groupBy("client_id", "kpi")
        .agg(
            sum_money("c_summ", where=date_col == report_date).alias("c_sum"),
            *prior_sums,
        )
        .withColumns(changes)
    )


def branch_totals(
    balances: DataFrame, branches: DataFrame, cutoff: date = BRANCH_CUTOFF
) -> DataFrame:
    """Sum the four KPIs per date and active branch, with a rollup across all active branches."""
    group_keys = ["date_report", "tb_id"]
    grouped = (
        _with_active_entry_count(reportable_balances(balances), branches, cutoff)
        .filter(col("active_entries") > 0)
        .groupingSets([group_keys, ["date_report"]], *group_keys)
    )
    # Aggregate separately from the distinct count to avoid shuffling four partial sums per client.
    kpi_totals = grouped.agg(*kpi_sums())
    client_counts = grouped.agg(count_distinct("client_id").alias("n_clients"))
    level = first_matching_label({"bank": col("tb_id").isNull()}, otherwise="branch")
    return join_null_safe(client_counts, kpi_totals, group_keys, "inner").select(
        "date_report", level.alias("level"), "tb_id", "n_clients", *map(str.lower, KPIS)
    )


def branch_activity(
    balances: DataFrame, branches: DataFrame, cutoff: date = BRANCH_CUTOFF
) -> DataFrame:
    """Return each active branch directory entry with its balance count and latest report date."""
    activity = (
        reportable_balances(balances)
        .groupBy(col("tb_id").alias("id_tb"))
        .agg(count("*").alias("n_balances"), F.max("date_report").alias("last_report"))
    )
    active_entries = active_branches(branches, cutoff)
    return active_entries.join(activity, "id_tb", "left").fillna({"n_balances": 0})


def cumulative_share(balances: DataFrame, report_date: date) -> DataFrame:
    """Rank clients with a positive total balance per KPI and add the cumulative portfolio share."""
    amount = col("sum_rev")
    client_totals = (
        client_balances(balances)
        .filter(col("date_report") == report_date)
        .groupBy("kpi", "client_id")
        .agg(sum_money("c_summ").alias("sum_rev"))
        .filter(amount > 0)
    )
    kpi_totals = {kpi: sum_money(amount, where=col("kpi") == kpi) for kpi in KPIS}
    materialized = materialize(client_totals, "holdings", **kpi_totals)
    total = coalesce(
        *(when(col("kpi") == kpi, materialized.metrics[kpi]) for kpi in KPIS)
    )

    holdings = materialized.rows.withColumn("descending", -amount)
    groups = OrderedGroups(holdings, ["kpi"], ["descending", "client_id"])
    ranked = groups.through(
        holdings, rnk=running_sum(lit(1)), cum_sum=running_sum(amount)
    )
    cumulative_pct = percent_of(col("cum_sum"), total).alias("cum_pers")
    return ranked.select(
        "kpi", "client_id", "sum_rev", "rnk", "cum_sum", cumulative_pct
    )


def unmatched_balances(
    balances: DataFrame,
    branches: DataFrame,
    clients: DataFrame,
    cutoff: date = BRANCH_CUTOFF,
) -> DataFrame:
    """Summarize all balances by the first reason the top-ten report drops or duplicates them."""
    active_entry_count = col("active_entries")
    early_drop_reason = first_matching_label(
        {
            "bad_kpi": col("kpi").isNull() | ~col("kpi").isin(*KPIS),
            "no_date": col("date_report").isNull(),
            "no_amount": col("c_summ").isNull() | (col("c_summ") == 0),
            "unknown_branch": active_entry_count.isNull(),
            "closed_branch": active_entry_count == 0,
        }
    )
    # Pre-aggregate per client so that clients with many balances do not skew the next join.
    client_totals = (
        _with_active_entry_count(balances, branches, cutoff)
        .withColumns(
            {"dropped_early": early_drop_reason, "doubled": active_entry_count > 1}
        )
        .groupBy("date_report", "dropped_early", "doubled", "client_id")
        .agg(count("*").alias("n_rows"), sum_money("c_summ").alias("total"))
    )
    known_clients = clients.select("client_id", lit(True).alias("known"))
    fallback_reason = first_matching_label(
        {"unknown_client": col("known").isNull(), "doubled_branch": col("doubled")},
        otherwise="ok",
    )
    return (
        client_totals.join(known_clients, "client_id", "left")
        .groupBy(
            "date_report", coalesce("dropped_early", fallback_reason).alias("reason")
        )
        .agg(F.sum("n_rows").alias("n_rows"), sum_money("total").alias("total"))
    )


def client_balances(balances: DataFrame) -> DataFrame:
    """Return balances with a known KPI and a client ID, including zero and null amounts."""
    return balances.filter(col("kpi").isin(*KPIS) & col("client_id").isNotNull())


def _with_active_entry_count(
    balances: DataFrame, branches: DataFrame, cutoff: date
) -> DataFrame:
    """Add the active directory entry count of each balance's branch; null for unknown branches."""
    entry_counts = branches.groupBy(col("id_tb").alias("tb_id")).agg(
        count_if(is_active(cutoff)).alias("active_entries")
    )
    return lookup_join(
        balances, entry_counts, ["tb_id"], dimension_rows=branches.count()
    )


def _client_sums(balances: DataFrame) -> DataFrame:
    return (
        reportable_balances(balances)
        .filter(col("client_id").isNotNull())
        .groupBy(*PORTFOLIO_KEYS, "client_id")
        .agg(sum_money("c_summ").alias("c_summ"))
    )
