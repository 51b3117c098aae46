-- The spot check of the drawn user.
SELECT * FROM spot_check_all_users WHERE user_id IN (SELECT user_id FROM pick_user)
