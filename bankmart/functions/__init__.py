"""Column expressions for the bank's business rules, using only Spark built-ins (no UDFs).

Functions take input column names. Those used by every job are written as SQL expressions,
which need a single JVM call where the equivalent ``Column`` tree would need dozens.
"""
