SELECT *, year(action_date)::INT AS action_year FROM corporate_actions
