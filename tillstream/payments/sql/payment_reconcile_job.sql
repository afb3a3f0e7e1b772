-- uses: feed_payments as payments, feed_receipts as receipts, reconciliation
SELECT * FROM reconciliation
