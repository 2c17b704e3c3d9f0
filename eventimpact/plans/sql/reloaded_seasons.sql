SELECT DISTINCT series, season FROM api_payloads SEMI JOIN flatten_results USING (payload_id)
