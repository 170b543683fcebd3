-- uses: backfill_all_weeks
SELECT * FROM backfill_all_weeks WHERE run_date = DATE '2024-05-14'
