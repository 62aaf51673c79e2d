SELECT ticker, date, open, high, low, close, volume, batch_id
FROM (${coerce_staged_types})
WHERE ticker IS NOT NULL
  AND batch_id IN (SELECT batch_id FROM (${validate_staged_batches}) WHERE verdict = 'passed')
QUALIFY batch_id = min(batch_id) OVER (PARTITION BY ticker, date)
