SELECT * FROM features SEMI JOIN sampled_users USING (user_id)
