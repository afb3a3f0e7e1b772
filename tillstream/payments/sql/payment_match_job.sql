-- uses: payment_reconcile_job
SELECT * EXCLUDE (status) FROM payment_reconcile_job WHERE status = 'matched'
