SELECT id, card_number, left(card_number, 4) || 'XXXXXXXX' || substring(card_number, 13) AS hidden
FROM shop_users
