"""``python -m cohortkit <command> ...``: the batch jobs' command line."""

from cohortkit.plans.cli import main

main()
