-- uses: payments, receipts, reconciliation
SELECT * FROM reconciliation
