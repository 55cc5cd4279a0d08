SELECT id, predicted, confidence FROM ledger LEFT JOIN (FROM {{predictions}} WHERE newest) USING (description)
