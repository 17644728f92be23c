-- uses: card_mask.sql
SELECT * FROM card_mask
