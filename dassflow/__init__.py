"""dassflow: questionnaire analytics on Spark.

Scores the 42-item Depression Anxiety Stress Scales and the Ten Item
Personality Inventory from wide response tables, bands the scores, decodes
coded background answers, builds ordered group reports, parses raw export
files, keeps a current copy of every submission, and trains forests that
predict a full scale score from a short form.

Every operator is a function from DataFrame to DataFrame (or Column to
Column) built from Spark's own expressions, so Catalyst prunes columns,
pushes filters to the Parquet scan and keeps the work in generated code.
"""

__version__ = "0.1.0"
