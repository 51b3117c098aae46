-- Prepared plays of the drawn user.
SELECT * FROM prepare_plays WHERE user_id IN (SELECT user_id FROM pick_user)
