"""Entity resolution for accounts that share contact details and probably belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.operators.components import connected_components
from cardmill.operators.joins import lookup_join
from cardmill.workspace import checkpoint


def linked_users(users: DataFrame) -> DataFrame:
    """Assign every final user to a group, linked transitively by shared valid emails and phone numbers.

    Users sharing a contact are linked to its minimum user ID instead of pairwise, so even a contact shared by
    millions adds only one edge per user. Emails contain `@`, so they never collide with digit-only phone numbers.
    """
    email = F.when(F.col("IsEmailValid"), F.col("EmailAddress"))
    phone = F.when(F.col("IsPhoneValid"), F.regexp_replace("PhoneNumber", "[^0-9]", ""))
    accounts = checkpoint(
        users.select(
            F.col("UserID").alias("user_id"), F.array(email, phone).alias("contacts")
        )
    )
    contacts = accounts.select(
        "user_id", F.explode("contacts").alias("contact")
    ).dropna()
    contact_stats = contacts.groupBy("contact").agg(
        F.min("user_id").alias("lowest"), F.count("*").alias("holders")
    )
    edges = lookup_join(
        contacts, contact_stats.filter(F.col("holders") > 1), "contact", "inner"
    ).select("user_id", "lowest")
    components = connected_components(edges).withColumnRenamed("node", "user_id")
    return accounts.join(components, "user_id", "left").select(
        "user_id",
        F.coalesce("component", "user_id").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )
