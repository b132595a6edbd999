"""Finding and redacting personal data with SQL functions alone.

``candidates`` proposes spans, ``model`` scores them with boosted trees that learn from annotated texts such as the
built-in ``examples``, and ``redaction`` selects and replaces them. The expressions are composed as SQL text, since
they nest many lambdas, and building those from Column objects takes thousands of calls into the JVM.
"""
