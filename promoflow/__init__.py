"""promoflow: trade-promotion request forms to monthly spend tables, as Spark DataFrame jobs.

Account managers fill promotion request workbooks by hand. promoflow reads the raw worksheet
grids of every delivered workbook, finds each form's header and columns, repairs the typed
values, merges repeated lines, phases quantities over calendar months, enriches and classifies
every line and writes review, upload, reject and reconciliation tables.

Each step is a ``DataFrame -> DataFrame`` operator; ``promoflow.plans.pipeline.FormPipeline``
chains them into one lazily planned job.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
