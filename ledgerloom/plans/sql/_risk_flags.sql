-- The known risk flags.
['gambling', 'unexplained inflow', 'synthetic_loop', 'fraud_like', 'overdraft_fee', 'bounced_dd']
