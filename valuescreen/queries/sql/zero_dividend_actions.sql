SELECT * FROM corporate_actions WHERE dividend = 0
