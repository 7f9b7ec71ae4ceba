-- The known source types.
['platform', 'agency', 'tuition', 'govt', 'refund', 'dd', 'pos', 'atm', 'cash_deposit', 'cheque', 'p2p', 'fraud_like']
