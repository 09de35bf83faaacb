SELECT id, block AS version_block, account, abstract_account, account_type, market, asset, size, margin, last_price
FROM typed_positions WHERE 96833946 BETWEEN block AND last_block AND is_open
