"""Recipe catalog parsing.

A recipe key reads ``<building>:<inputs>=><outputs>``; each side is a list of
``<quantity>x<TICKER>`` items joined by ``-``, e.g. ``FBR:2xSTL-1xCHP=>40xBOL``.
Parsing is pure column work (``split``, ``inline``, ``try_cast``), so it
stays in generated code and scales with the catalog.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketforge.functions.columns import SECONDS_PER_DAY, integer_text

RECIPE_KEY = ["Key", "Building", "Duration"]


def distinct_recipes(recipes: DataFrame) -> DataFrame:
    """Recipe rows with repeats removed."""
    return recipes.select("Key", "Building", F.col("Duration").cast("bigint")).distinct()


def recipe_sides(recipes: DataFrame) -> DataFrame:
    """Split each distinct recipe key into its recipe text and two sides.

    Recipe is the text after the last ':'; RecipeInputs the text before the
    first '=>'; RecipeOutputs the text between the first '=>' and a second
    one (or the end), null when there is no '=>'.
    """
    recipe = F.substring_index(F.col("Key"), ":", -1)
    arrow = F.instr(recipe, "=>")
    after_arrow = F.expr("substring(substring_index(Key, ':', -1), "
                         "instr(substring_index(Key, ':', -1), '=>') + 2)")
    return distinct_recipes(recipes).select(
        *RECIPE_KEY,
        recipe.alias("Recipe"),
        F.substring_index(recipe, "=>", 1).alias("RecipeInputs"),
        F.when(arrow > 0, F.substring_index(after_arrow, "=>", 1)).alias("RecipeOutputs"),
    )


def _items(side: Column) -> Column:
    """Parse a side into an array of (quantity text, ticker) structs."""
    return F.transform(
        F.split(side, "-"),
        lambda item: F.struct(
            F.get(F.split(item, "x"), 0).alias("qty_text"),
            F.get(F.split(item, "x"), 1).alias("ticker")))


def _item_rows(sides: DataFrame, side_col: str, qty_name: str, ticker_name: str,
               extra=()) -> DataFrame:
    exploded = sides.select(*RECIPE_KEY, "Recipe", *extra, F.inline(_items(F.col(side_col))))
    return (exploded
            .where(integer_text("qty_text"))
            .select(*RECIPE_KEY, "Recipe", *extra,
                    F.col("qty_text").try_cast("bigint").alias(qty_name),
                    F.col("ticker").alias(ticker_name))
            .where(F.col(qty_name).isNotNull()))


def recipe_inputs(sides: DataFrame, extra=()) -> DataFrame:
    """One row per well-formed input item: InputQuantity and InputMaterial.

    ``extra`` names further columns of ``sides`` to carry along.
    """
    return _item_rows(sides, "RecipeInputs", "InputQuantity", "InputMaterial", extra)


def recipe_outputs(sides: DataFrame, extra=()) -> DataFrame:
    """One row per well-formed output item: OutputQuantity and OutputMaterial."""
    return _item_rows(sides, "RecipeOutputs", "OutputQuantity", "OutputMaterial", extra)


def runs_per_day(duration: Column) -> Column:
    """Runs a day at the given duration in seconds; null for 0 or null."""
    return F.try_divide(F.lit(float(SECONDS_PER_DAY)), duration.cast("double"))


def recipe_throughput(outputs: DataFrame) -> DataFrame:
    """Runs and units per day of each output ticker of each recipe.

    An output listed twice has its quantities summed first, so throughput
    counts it once with the full quantity.
    """
    return (outputs.where(F.col("OutputMaterial").isNotNull())
            .groupBy("Key", "Building", "Recipe", "Duration", "OutputMaterial")
            .agg(F.sum("OutputQuantity").alias("OutputQuantity"))
            .select("Key", "Building", "Recipe",
                    F.col("Duration").cast("double").alias("Duration"),
                    "OutputMaterial", "OutputQuantity",
                    runs_per_day(F.col("Duration")).alias("RunsPerDay"))
            .withColumn("UnitsPerDay", F.col("RunsPerDay") * F.col("OutputQuantity")))


def recipe_quarantine_checks(recipes: DataFrame, buildings: DataFrame,
                             materials: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate the recipe catalog.

    Returns ``(clean, quarantine)``: the distinct rows that fail no check, and
    one row per distinct row and failed check with its Reason.  A recipe without
    ``=>`` has no outputs; its text is checked as inputs.
    """
    counted = (recipes.select("Key", "Building", F.col("Duration").cast("bigint"))
               .groupBy(*RECIPE_KEY).agg(F.count(F.lit(1)).alias("n")))
    recipe = F.substring_index(F.col("Key"), ":", -1)
    parts = F.split(recipe, "=>", -1)
    with_parts = counted.select(
        "*",
        (F.instr(F.col("Key"), ":") > 0).alias("has_colon"),
        (F.size(parts) == 2).alias("one_arrow"),
        F.substring_index(F.col("Key"), ":", 1).alias("prefix"),
        F.get(parts, 0).alias("inputs_text"),
        F.get(parts, 1).alias("outputs_text"),
    )
    well_formed_item = r"(?s)\A[0-9]+x.+\z"

    def item_list(text: str) -> Column:
        return F.when(F.col(text) == "", F.array().cast("array<string>")) \
            .otherwise(F.split(F.col(text), "-", -1))

    all_items = F.concat(item_list("inputs_text"), F.coalesce(item_list("outputs_text"),
                                                               F.array().cast("array<string>")))
    bad_quantity = F.exists(all_items, lambda it: ~(
        it.rlike(well_formed_item)
        & (F.substring_index(it, "x", 1).try_cast("decimal(38,0)") > 0)))
    out_tickers = F.transform(item_list("outputs_text"), lambda it: F.get(F.split(it, "x", 2), 1))
    repeated_output = F.size(F.filter(out_tickers, lambda t: t.isNotNull())) > \
        F.size(F.array_distinct(F.filter(out_tickers, lambda t: t.isNotNull())))
    tickers = F.filter(F.transform(all_items, lambda it: F.get(F.split(it, "x", 2), 1)),
                       lambda t: t.isNotNull() & (t != ""))

    material_set = materials.select("Ticker").distinct()
    # Unknown materials: explode the distinct item tickers and anti-join the catalog.
    item_tickers = with_parts.select(*RECIPE_KEY, F.explode(tickers).alias("Ticker")).distinct()
    unknown = (item_tickers.join(material_set, "Ticker", "left_anti")
               .select(*RECIPE_KEY).distinct().withColumn("unknown_material", F.lit(True)))
    listed = buildings.select(F.col("Ticker").alias("Building")).distinct() \
        .withColumn("building_known", F.lit(True))

    checked = (with_parts
               .join(unknown, RECIPE_KEY, "left")
               .join(listed, "Building", "left"))
    malformed = ~F.col("has_colon") | ~F.col("one_arrow")
    reasons = F.array(
        F.when(malformed, F.lit("bad_format")),
        F.when(~F.col("prefix").eqNullSafe(F.col("Building")), F.lit("building_mismatch")),
        F.when(F.col("building_known").isNull(), F.lit("unknown_building")),
        F.when(bad_quantity, F.lit("bad_quantity")),
        F.when(F.col("unknown_material").isNotNull(), F.lit("unknown_material")),
        F.when(repeated_output, F.lit("repeated_output")),
        F.when(F.coalesce("outputs_text", F.lit("")) == "", F.lit("no_outputs")),
        F.when(F.col("Duration").isNull() | ~(F.col("Duration") > 0), F.lit("bad_duration")),
        F.when(F.col("n") > 1, F.lit("repeated_row")),
    )
    flagged = checked.select(*RECIPE_KEY, F.filter(reasons, lambda r: r.isNotNull()).alias("reasons"))
    quarantine = flagged.select(*RECIPE_KEY, F.explode("reasons").alias("Reason"))
    # A repeated but otherwise valid row is kept once in the clean table.
    clean = (flagged.where(F.size(F.array_remove("reasons", "repeated_row")) == 0)
             .select(*RECIPE_KEY))
    return clean, quarantine
