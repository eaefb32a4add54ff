"""``python -m riskscope JOB --data-dir ...`` runs any job; ``--help`` lists them."""

from riskscope import catalog, cli

if __name__ == "__main__":
    cli.dispatch_job(catalog.jobs())
