SELECT did FROM cohort_snapshots WHERE src = 'bidgrid' AND dt = DATE '2022-12-17'
