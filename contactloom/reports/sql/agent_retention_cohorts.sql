WITH activity AS (
    SELECT factory_name, agent_bp_number, date_trunc('month', conversation_date)::DATE AS month,
           min(month) OVER (PARTITION BY factory_name, agent_bp_number) AS cohort_month
    FROM segments WHERE factory_name IS NOT NULL AND agent_bp_number IS NOT NULL AND conversation_date IS NOT NULL),
cohorts AS (
    SELECT factory_name, cohort_month, count(DISTINCT agent_bp_number) AS cohort_agents FROM activity GROUP BY ALL)
SELECT factory_name, cohort_month, date_diff('month', cohort_month, month)::INT AS months_since,
       count(DISTINCT agent_bp_number) AS active_agents, cohort_agents, active_agents / cohort_agents AS retention
FROM activity JOIN cohorts USING (factory_name, cohort_month)
GROUP BY factory_name, cohort_month, months_since, cohort_agents
