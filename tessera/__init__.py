"""tessera: matrix analytics on Spark DataFrames.

Matrices are ordinary DataFrames in one of three layouts:

* dense rows   ``row_id BIGINT, vec ARRAY<DOUBLE>``
* sparse rows  ``row_id BIGINT, size INT, idx ARRAY<INT>, vals ARRAY<DOUBLE>``
* entries      ``i BIGINT, j BIGINT, v DOUBLE`` (an absent cell is zero)

Operators take and return DataFrames and stay lazy, so chains such as
centring, covariance and projection become one Spark plan.  Jobs in
:mod:`tessera.plans.jobs` add validation, reports and committed output
folders on top of the operators.
"""

__version__ = "0.1.0"
