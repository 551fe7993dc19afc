"""Expected output schemas of the built-in reports, which downstream consumers rely on."""

REPORT_SCHEMAS = {
    "active_branches": (
        "id_tb bigint, tb_name string, date_end date, n_balances bigint, last_report date"
    ),
    "all_jobs_run": (
        "act_date date, oper_msg string, er_code string, ins_row bigint, upd_row bigint, "
        "del_row bigint"
    ),
    "apply_line_changes": (
        "line_id bigint, id_order bigint, price decimal(18,2), qty int, sum_order decimal(38,2)"
    ),
    "balance_quantiles_approx": (
        "date_report date, kpi string, n_rows bigint, p50 decimal(18,2), p90 decimal(18,2), "
        "p99 decimal(18,2)"
    ),
    "below_salary_floor": (
        "empno bigint, ename string, job string, deptno bigint, sal decimal(18,2), "
        "new_sal decimal(18,2)"
    ),
    "benchmark_salary": (
        "job string, holders bigint, empno bigint, sal decimal(18,2), lowest_sal decimal(18,2), "
        "highest_sal decimal(18,2)"
    ),
    "busy_orders_approx": "id_order bigint, n_changes bigint",
    "change_audit": (
        "user_namee string, act_date date, seq bigint, er_code string, er_msg string, "
        "oper_msg string, upd_row bigint, ins_row bigint, del_row bigint"
    ),
    "change_audit_stream": (
        "hour_start timestamp_ntz, user_namee string, ins_row bigint, upd_row bigint, "
        "del_row bigint, bad_row bigint, late_row bigint"
    ),
    "client_segments": (
        "client_id bigint, f_act double, f_psv double, f_od double, f_zap double, segment int"
    ),
    "debt_aging": (
        "company_name string, c_sum decimal(38,2), since_w decimal(38,2), since_m decimal(38,2), "
        "since_q decimal(38,2), since_y decimal(38,2)"
    ),
    "debt_by_period": "namee string, period_type string, sum_dolg decimal(38,2), n_rows bigint",
    "debt_dynamics": (
        "company_name string, actual_date date, date_srez date, period_type string, "
        "c_sum decimal(38,2), c_sum_last decimal(38,2), dynamicc decimal(38,2)"
    ),
    "debt_dynamics_carry_forward": (
        "company_name string, period_type string, date_srez date, last_balance_date date, "
        "c_sum decimal(38,2), c_sum_last decimal(38,2), dynamicc decimal(38,2)"
    ),
    "debt_growth_model": "company_name string, actual_date date, grew boolean, score double",
    "debt_growth_streaks": (
        "company_name string, first_friday date, last_friday date, n_weeks bigint, "
        "growth decimal(38,2)"
    ),
    "debt_label_check": (
        "period_type string, expected string, verdict string, n_rows bigint, debtors bigint, "
        "sum_dolg decimal(38,2)"
    ),
    "debt_movement_summary": (
        "actual_date date, period_type string, direction string, debtors bigint, "
        "c_sum decimal(38,2), c_sum_last decimal(38,2)"
    ),
    "debt_report_load": (
        "company_name string, actual_date date, date_srez date, period_type string, "
        "c_sum decimal(38,2), c_sum_last decimal(38,2), dynamicc decimal(38,2)"
    ),
    "debt_report_refresh": (
        "company_name string, actual_date date, date_srez date, period_type string, "
        "c_sum decimal(38,2), c_sum_last decimal(38,2), dynamicc decimal(38,2)"
    ),
    "debt_report_stream": (
        "company_name string, actual_date date, date_srez date, period_type string, "
        "c_sum decimal(38,2), c_sum_last decimal(38,2), dynamicc decimal(38,2)"
    ),
    "debt_restatements": (
        "actual_date date, company_name string, late_rows bigint, reported_sum decimal(38,2), "
        "final_sum decimal(38,2), days_late int"
    ),
    "debt_top_movers": (
        "period_type string, direction string, rnk int, company_name string, c_sum decimal(38,2), "
        "c_sum_last decimal(38,2), dynamicc decimal(38,2)"
    ),
    "debt_trend_forecast": "company_name string, n_weeks bigint, slope double, forecast double",
    "debt_weekly_backfill": (
        "company_name string, actual_date date, date_srez date, period_type string, "
        "c_sum decimal(38,2), c_sum_last decimal(38,2), dynamicc decimal(38,2)"
    ),
    "debt_weekly_catch_up": (
        "actual_date date, period_type string, date_srez date, ins_row bigint, "
        "c_sum decimal(38,2), c_sum_last decimal(38,2), dynamicc decimal(38,2)"
    ),
    "debtor_client_exposure": (
        "match_key string, debt decimal(38,2), matches bigint, client_id bigint, "
        "act_ost decimal(38,2), psv_ost decimal(38,2)"
    ),
    "debtor_name_clusters": (
        "match_key string, cluster_key string, cluster_size bigint, cluster_debt decimal(38,2)"
    ),
    "debtor_name_variants": (
        "namee string, match_key string, main_name string, spellings bigint, "
        "group_debt decimal(38,2)"
    ),
    "discount_cost": (
        "discount decimal(5,2), n_orders bigint, n_lines bigint, gross decimal(38,2), "
        "net decimal(38,2), given_away decimal(38,2)"
    ),
    "distinct_clients_approx": (
        "kpi string, level string, tb_id bigint, n_rows bigint, n_clients bigint"
    ),
    "failed_calls_log": (
        "operation string, empno bigint, job string, table_name string, er_code string, "
        "er_msg string"
    ),
    "headcount_payroll_by_month": (
        "month_end date, deptno bigint, headcount bigint, payroll decimal(38,2)"
    ),
    "index_coverage": (
        "owner string, table_name string, n_columns bigint, n_indexes bigint, "
        "indexed_columns bigint, constraint_indexes bigint"
    ),
    "index_salaries": (
        "empno bigint, ename string, job string, mgr bigint, hiredate date, sal decimal(18,2), "
        "comm decimal(18,2), deptno bigint, date_start date, date_end date"
    ),
    "indexation_cost_by_dept": (
        "deptno bigint, staff_rows bigint, raised_rows bigint, payroll_before decimal(38,2), "
        "payroll_after decimal(38,2), cost decimal(38,2)"
    ),
    "indexation_cost_by_manager": "empno bigint, subordinates bigint, cost decimal(38,2)",
    "indexation_row_errors": (
        "empno bigint, ename string, old_sal decimal(18,2), new_sal decimal(18,2), "
        "er_code string, er_msg string"
    ),
    "indexation_scenarios": (
        "job string, divisor int, benchmark decimal(18,2), floor_sal decimal(18,2), "
        "raised_rows bigint, cost decimal(38,2)"
    ),
    "job_change_outcomes": (
        "seq bigint, empno bigint, job string, effective_date date, outcome string, "
        "old_job string"
    ),
    "job_history_check": (
        "empno bigint, repeated_rows bigint, open_rows bigint, undated_rows bigint, "
        "reversed_rows bigint, overlap_pairs bigint, gap_days bigint"
    ),
    "job_history_scd2": (
        "empno bigint, ename string, job string, mgr bigint, hiredate date, sal decimal(18,2), "
        "comm decimal(18,2), deptno bigint, date_start date, date_end date"
    ),
    "job_history_spells": (
        "empno bigint, job string, date_start date, date_end date, versions bigint"
    ),
    "job_history_stream": (
        "empno bigint, ename string, job string, mgr bigint, hiredate date, sal decimal(18,2), "
        "comm decimal(18,2), deptno bigint, date_start date, date_end date"
    ),
    "job_transitions": (
        "from_job string, to_job string, moves bigint, employees bigint, avg_days double"
    ),
    "kpi_snapshot": (
        "date_report date, kpi string, tb_id bigint, client_id bigint, c_summ decimal(18,2)"
    ),
    "line_change_images": (
        "seq bigint, line_id bigint, op string, old_order bigint, old_price decimal(18,2), "
        "old_qty int, new_order bigint, new_price decimal(18,2), new_qty int, effect string"
    ),
    "lookup_versions": (
        "empno bigint, job string, status string, matches bigint, ename string, mgr bigint, "
        "hiredate date, sal decimal(18,2), comm decimal(18,2), deptno bigint, date_start date, "
        "date_end date"
    ),
    "order_amount_history": "id bigint, seq bigint, amount decimal(38,2)",
    "order_integrity_check": "id_order bigint, fault string, n_lines bigint",
    "order_lines_net_changes": (
        "line_id bigint, op string, seq bigint, id_order bigint, price decimal(18,2), qty int"
    ),
    "order_maintenance_cycle": (
        "stage int, changed_lines bigint, rejects bigint, n_lines bigint, "
        "total_amount decimal(38,2)"
    ),
    "order_totals": "id bigint, discount decimal(5,2), n_lines bigint, amount decimal(38,2)",
    "order_totals_as_of": "as_of date, id bigint, amount decimal(38,2)",
    "order_totals_stream": "id bigint, discount decimal(5,2), amount decimal(38,2)",
    "packages_to_recompile": (
        "owner string, package_name string, invalid_specification boolean, invalid_body boolean, "
        "owners bigint"
    ),
    "period_compare": (
        "namee string, c_sum decimal(38,2), c_sum_last decimal(38,2), dynamicc decimal(38,2)"
    ),
    "period_slices": "actual_date date, period_type string, date_srez date",
    "portfolio_concentration": (
        "date_report date, kpi string, tb_id bigint, n_clients bigint, total decimal(38,2), "
        "top1_share double, top10_share double, hhi double"
    ),
    "portfolio_cumulative_share": (
        "kpi string, client_id bigint, sum_rev decimal(38,2), rnk bigint, cum_sum decimal(38,2), "
        "cum_pers decimal(38,2)"
    ),
    "portfolio_dynamics": (
        "client_id bigint, kpi string, c_sum decimal(38,2), c_sum_m decimal(38,2), "
        "c_sum_q decimal(38,2), c_sum_y decimal(38,2), change_m decimal(38,2), "
        "change_q decimal(38,2), change_y decimal(38,2)"
    ),
    "portfolio_share": (
        "date_report date, kpi string, tb_id bigint, client_id bigint, c_summ decimal(18,2), "
        "branch_total decimal(38,2), pers decimal(38,2)"
    ),
    "portfolio_totals": (
        "date_report date, level string, tb_id bigint, n_clients bigint, act_ost decimal(38,2), "
        "psv_ost decimal(38,2), od_ost decimal(38,2), zap_ost decimal(38,2)"
    ),
    "portfolio_unmatched_balances": (
        "date_report date, reason string, n_rows bigint, total decimal(38,2)"
    ),
    "price_lines_stream": (
        "seq bigint, line_id bigint, id_order bigint, price decimal(18,2), qty int, "
        "discount decimal(5,2), sum_order decimal(38,2)"
    ),
    "price_order_lines": (
        "line_id bigint, id_order bigint, price decimal(18,2), qty int, discount decimal(5,2), "
        "sum_order decimal(38,2)"
    ),
    "refresh_order_totals": (
        "id bigint, discount decimal(5,2), amount_before decimal(38,2), amount decimal(38,2), "
        "touched boolean"
    ),
    "rename_job": (
        "empno bigint, ename string, job string, mgr bigint, hiredate date, sal decimal(18,2), "
        "comm decimal(18,2), deptno bigint, date_start date, date_end date"
    ),
    "reporting_lines": "empno bigint, mgr bigint, status string, top_empno bigint, depth int",
    "salary_change_report": "ename string, old_sal decimal(18,2), new_sal decimal(18,2)",
    "schema_drift": (
        "table_name string, column_name string, difference string, main_type string, "
        "copy_type string"
    ),
    "schema_report": (
        "table_name string, section int, position int, msg string, ttype string, info string"
    ),
    "split_rejects": (
        "empno bigint, ename string, job string, mgr bigint, hiredate date, sal decimal(18,2), "
        "comm decimal(18,2), deptno bigint, date_start date, date_end date, er_code string, "
        "er_msg string"
    ),
    "staff_as_of": (
        "empno bigint, versions bigint, ename string, job string, sal decimal(18,2), "
        "deptno bigint, mgr bigint, mgr_name string, mgr_job string"
    ),
    "staff_maintenance_cycle": (
        "stage int, job string, versions bigint, open_rows bigint, payroll decimal(38,2), "
        "below_floor bigint"
    ),
    "top_clients": (
        "date_report date, client_id bigint, client_name string, tb_id bigint, tb_name string, "
        "kpi string, sum_rev decimal(18,2), pers decimal(38,2), rnk int"
    ),
    "top_clients_bank_wide": (
        "date_report date, kpi string, rnk int, client_id bigint, client_name string, "
        "branches bigint, sum_rev decimal(38,2), pers decimal(38,2)"
    ),
    "top_clients_rank_moves": (
        "date_report date, kpi string, tb_id bigint, client_id bigint, rnk int, rnk_last int, "
        "move string"
    ),
    "top_clients_reload": (
        "call_no int, date_report date, kpi string, accepted boolean, ins_row bigint, "
        "table_rows bigint, table_sum decimal(38,2)"
    ),
    "top_clients_stream": (
        "date_report date, tb_id bigint, rnk int, client_id bigint, c_summ decimal(18,2), "
        "pers decimal(38,2)"
    ),
    "top_debtors_by_share": (
        "actual_date date, rnk int, company_name string, c_sum decimal(38,2), pers decimal(38,2)"
    ),
    "top_n_by_share": (
        "date_report date, kpi string, tb_id bigint, rnk int, client_id bigint, "
        "c_summ decimal(18,2), pers decimal(38,2)"
    ),
}
