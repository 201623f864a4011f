SELECT did, src, dt FROM cohort_snapshots WHERE src = 'adlayer'
