-- Every figure of the report as a row.
WITH volumes (section, campaigns, sent, clicks, checks, ctr, conversion) AS (
    SELECT 'overview', COLUMNS(*)::DOUBLE FROM {{campaign_overview}}
    UNION ALL
    SELECT strftime(week_start, '%Y-%m-%d'), campaigns_count, coalesce(total_sent, 0), total_clicks, total_actions,
           overall_ctr, overall_conversion_rate
    FROM {{weekly_trends}}
), engagement (section, users, avg_received, avg_clicked, avg_checked, clickers, checkers, click_rate, check_rate) AS (
    SELECT 'engagement', COLUMNS(*)::DOUBLE FROM {{engagement_summary}}
), response (section, avg_days, responses, same_day, same_day_rate, week, week_rate) AS (
    SELECT 'response', COLUMNS(*)::DOUBLE FROM {{response_overview}}
)
FROM volumes UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE section)))
UNION ALL FROM engagement UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE section)))
UNION ALL FROM response UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE section)))
