-- uses: accepted_rows
SELECT run_date, due_date, ((run_date - due_date) // 7)::INTEGER AS weeks_late, count(*) AS sale_count,
       sum(sale_amount)::DECIMAL(28, 2) AS sale_amount, count(*) / sum(count(*)) OVER (PARTITION BY due_date) AS share
FROM (SELECT *, date_trunc('week', sale_time)::DATE + 8 AS due_date FROM accepted_rows)
GROUP BY run_date, due_date
