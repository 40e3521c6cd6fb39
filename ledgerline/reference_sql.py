"""Reference SQL (DuckDB dialect) for the jobs in ``ledgerline.jobs``.

Each constant states, independently of the Spark code, what one job returns,
over the raw feeds registered as views under their feed names
(``crm_cust_info``, ``crm_prd_info``, ``crm_sales_details``,
``erp_cust_az12``, ``erp_loc_a101``, ``erp_px_cat_g1v2``, ``crm_sales_csv``).
The tests run both and compare the rows.  Jobs whose result is approximate,
clustered or stamped with run times have no constant here; they are tested
against brute-force checks instead.

The load time of the jobs is 2026-01-01 00:00:00.
"""

from __future__ import annotations

from ledgerline.schemas import BRONZE, BRONZE_TEXT_LENGTH

_AS_OF_DATE = "DATE '2026-01-01'"
_AS_OF_TS = "TIMESTAMP '2026-01-01 00:00:00'"


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


def _parsed(col: str) -> str:
    return (f"CASE WHEN {col} > 0 AND length(CAST({col} AS VARCHAR)) = 8 "
            f"THEN CAST(try_strptime(CAST({col} AS VARCHAR), '%Y%m%d') AS DATE) END")


_REPAIRED_AMOUNT = ("CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> sls_quantity * abs(sls_price) "
                    "THEN sls_quantity * abs(sls_price) ELSE sls_sales END")
_DERIVED_PRICE = ("CASE WHEN sls_price IS NULL OR sls_price <= 0 "
                  "THEN CAST(sls_sales // nullif(sls_quantity, 0) AS INTEGER) ELSE sls_price END")

_CUSTOMER_ORDER = ("cst_create_date DESC NULLS LAST, cst_key DESC NULLS LAST, cst_firstname DESC NULLS LAST, "
                   "cst_lastname DESC NULLS LAST, cst_marital_status DESC NULLS LAST, cst_gndr DESC NULLS LAST")

_CLEANSED_CUSTOMER_COLUMNS = """cst_id, cst_key, trim(cst_firstname) AS cst_firstname, trim(cst_lastname) AS cst_lastname,
    CASE upper(trim(cst_marital_status)) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END AS cst_marital_status,
    CASE upper(trim(cst_gndr)) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
    cst_create_date"""


def _newest_customers(name: str, records: str = "cst_id IS NOT NULL") -> str:
    return f"""{name} AS (
  SELECT {_CLEANSED_CUSTOMER_COLUMNS}
  FROM (SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY {_CUSTOMER_ORDER}) AS rn
        FROM crm_cust_info WHERE {records}) WHERE rn = 1)"""


SILVER_CUSTOMERS_CTE = _newest_customers("silver_customers")

SILVER_PRODUCTS_CTE = """silver_products AS (
  SELECT prd_id, replace(substr(prd_key, 1, 5), '-', '_') AS cat_id, substr(prd_key, 7) AS prd_key, prd_nm,
    coalesce(prd_cost, 0) AS prd_cost,
    CASE upper(trim(prd_line)) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales'
      WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
    CAST(prd_start_dt AS DATE) AS prd_start_dt,
    CAST(lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST)
         AS DATE) - 1 AS prd_end_dt
  FROM crm_prd_info)"""

SILVER_SALES_CTE = f"""silver_sales AS (
  SELECT sls_ord_num, sls_prd_key, sls_cust_id,
    {_parsed('sls_order_dt')} AS sls_order_dt,
    {_parsed('sls_ship_dt')} AS sls_ship_dt,
    {_parsed('sls_due_dt')} AS sls_due_dt,
    CAST({_REPAIRED_AMOUNT} AS INTEGER) AS sls_sales,
    sls_quantity,
    {_DERIVED_PRICE} AS sls_price
  FROM crm_sales_details)"""

SILVER_DEMOGRAPHICS_CTE = f"""silver_demographics AS (
  SELECT DISTINCT
    CASE WHEN upper(substr(cid, 1, 2)) = 'NA' THEN substr(cid, 4) ELSE cid END AS cid,
    CASE WHEN bdate > {_AS_OF_DATE} THEN NULL ELSE bdate END AS bdate,
    CASE WHEN upper(trim(gen)) IN ('F', 'FEMALE') THEN 'Female' WHEN upper(trim(gen)) IN ('M', 'MALE') THEN 'Male'
      ELSE 'n/a' END AS gen
  FROM erp_cust_az12)"""

_COUNTRY = """CASE WHEN upper(trim(cntry)) = 'DE' THEN 'Germany'
      WHEN upper(trim(cntry)) IN ('US', 'USA') THEN 'United States'
      WHEN cntry IS NULL OR trim(cntry) = '' THEN 'n/a' ELSE trim(cntry) END"""

SILVER_LOCATIONS_CTE = f"""silver_locations AS (
  SELECT replace(cid, '-', '') AS cid, {_COUNTRY} AS cntry FROM erp_loc_a101)"""

SILVER_CATEGORIES_CTE = "silver_categories AS (SELECT id, cat, subcat, maintenance FROM erp_px_cat_g1v2)"

DIM_CUSTOMER_CTE = f"""dim_customer AS (
  SELECT row_number() OVER (ORDER BY cst_id ASC NULLS FIRST, first_name ASC NULLS FIRST, last_name ASC NULLS FIRST,
           marital_status ASC NULLS FIRST, gender ASC NULLS FIRST, create_date ASC NULLS FIRST) AS customer_key,
         CAST(cst_id AS VARCHAR) AS customer_id, first_name, last_name, marital_status, gender, create_date,
         {_AS_OF_TS} AS last_modified_date
  FROM (SELECT DISTINCT cst_id, cst_firstname AS first_name, cst_lastname AS last_name,
               cst_marital_status AS marital_status, cst_gndr AS gender, cst_create_date AS create_date
        FROM silver_customers))"""

DIM_PRODUCT_CTE = f"""dim_product AS (
  SELECT row_number() OVER (ORDER BY prd_id ASC NULLS FIRST, valid_from ASC NULLS FIRST, valid_to ASC NULLS LAST,
           product_number ASC NULLS FIRST, product_name ASC NULLS FIRST, category ASC NULLS FIRST,
           sub_category ASC NULLS FIRST, unit_price ASC NULLS FIRST) AS product_key,
         CAST(prd_id AS VARCHAR) AS product_id, product_number, product_name, category, sub_category, unit_price,
         valid_from, valid_to, {_AS_OF_TS} AS last_modified_date
  FROM (SELECT DISTINCT p.prd_id, p.prd_key AS product_number, p.prd_nm AS product_name, c.cat AS category,
               c.subcat AS sub_category, CAST(p.prd_cost AS DECIMAL(10,2)) AS unit_price,
               p.prd_start_dt AS valid_from, p.prd_end_dt AS valid_to
        FROM silver_products p JOIN silver_categories c ON p.cat_id = c.id))"""

SALES_WITH_CUSTOMER_CTE = """sales_with_customer AS (
  SELECT s.*, c.customer_key, row_number() OVER () AS line_id
  FROM silver_sales s JOIN dim_customer c ON CAST(s.sls_cust_id AS VARCHAR) = c.customer_id)"""

_FIRST_VERSION_CTE = """first_version AS (
  SELECT product_number, min(valid_from) AS first_from FROM dim_product
  WHERE valid_from IS NOT NULL GROUP BY product_number)"""


def _chosen_version(source: str, date_col: str, name: str) -> str:
    return f"""{name} AS (
  SELECT s.line_id, min(v.product_key) AS product_key
  FROM {source} s
  JOIN dim_product v ON v.product_number = s.sls_prd_key
  LEFT JOIN first_version f ON f.product_number = s.sls_prd_key
  WHERE (s.{date_col} IS NULL AND v.valid_to IS NULL)
     OR (s.{date_col} IS NOT NULL AND v.valid_from <= s.{date_col} AND (v.valid_to IS NULL OR s.{date_col} <= v.valid_to))
     OR (s.{date_col} IS NOT NULL AND s.{date_col} < f.first_from AND v.valid_from = f.first_from)
  GROUP BY s.line_id)"""


FACT_LINES_CTE = f"""{_FIRST_VERSION_CTE},
{_chosen_version('sales_with_customer', 'sls_order_dt', 'chosen_version')},
facts AS (
  SELECT s.customer_key, v.product_key,
         CAST(year(s.sls_order_dt) * 10000 + month(s.sls_order_dt) * 100 + day(s.sls_order_dt) AS INTEGER) AS date_key,
         s.sls_quantity AS quantity, CAST(s.sls_price AS DECIMAL(10,2)) AS unit_price,
         CAST(s.sls_quantity * CAST(s.sls_price AS DECIMAL(10,2)) AS DECIMAL(10,2)) AS total_amount,
         {_AS_OF_TS} AS created_date
  FROM sales_with_customer s JOIN chosen_version v ON s.line_id = v.line_id)"""

DIM_DATE_CTE = """date_bounds AS (SELECT min(year(sls_order_dt)) AS lo, max(year(sls_order_dt)) AS hi FROM silver_sales),
dim_date AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS full_date,
         CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month,
         strftime(d, '%B') AS month_name, CAST(day(d) AS INTEGER) AS day,
         CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week, strftime(d, '%A') AS day_name,
         dayofweek(d) IN (0, 6) AS is_weekend
  FROM (SELECT CAST(g AS DATE) AS d FROM date_bounds,
        generate_series(make_date(lo, 1, 1), make_date(hi, 12, 31), INTERVAL 1 DAY) AS t(g)
        WHERE lo IS NOT NULL))"""

PROFILE_CTE = """demo_per_key AS (
  SELECT cid, max(bdate) AS birth_date,
         CASE WHEN count(DISTINCT CASE WHEN gen IN ('Female', 'Male') THEN gen END) = 1
              THEN max(CASE WHEN gen IN ('Female', 'Male') THEN gen END) ELSE 'n/a' END AS erp_gender
  FROM silver_demographics WHERE cid IS NOT NULL GROUP BY cid),
loc_per_key AS (
  SELECT cid, coalesce(min(CASE WHEN cntry <> 'n/a' THEN cntry END), 'n/a') AS country
  FROM silver_locations WHERE cid IS NOT NULL GROUP BY cid),
customer_profile AS (
  SELECT c.cst_id, c.cst_key, c.cst_firstname AS first_name, c.cst_lastname AS last_name,
         c.cst_marital_status AS marital_status,
         CASE WHEN c.cst_gndr = 'n/a' THEN coalesce(d.erp_gender, 'n/a') ELSE c.cst_gndr END AS gender,
         coalesce(d.erp_gender, 'n/a') AS erp_gender, d.birth_date, coalesce(l.country, 'n/a') AS country,
         c.cst_create_date AS create_date
  FROM silver_customers c LEFT JOIN demo_per_key d ON c.cst_key = d.cid LEFT JOIN loc_per_key l ON c.cst_key = l.cid)"""

_STAR = [SILVER_CUSTOMERS_CTE, SILVER_PRODUCTS_CTE, SILVER_SALES_CTE, SILVER_CATEGORIES_CTE, DIM_CUSTOMER_CTE,
         DIM_PRODUCT_CTE, SALES_WITH_CUSTOMER_CTE, FACT_LINES_CTE]
_PROFILE = [SILVER_DEMOGRAPHICS_CTE, SILVER_LOCATIONS_CTE, PROFILE_CTE]

# -- cleansing rules -------------------------------------------------------------------

LATEST_CUSTOMER_PER_ID = f"""SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date
FROM (SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY {_CUSTOMER_ORDER}) AS rn
      FROM crm_cust_info WHERE cst_id IS NOT NULL) WHERE rn = 1"""

KEYED_OR_LATEST_CUSTOMERS = f"""SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date
FROM (SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY {_CUSTOMER_ORDER}) AS rn FROM crm_cust_info)
WHERE rn = 1 OR cst_id IS NOT NULL"""

TRIMMED_CUSTOMER_NAMES = """SELECT cst_id, cst_key, trim(cst_firstname) AS cst_firstname, trim(cst_lastname) AS cst_lastname,
       cst_marital_status, cst_gndr, cst_create_date FROM crm_cust_info"""

DECODED_CODES = """SELECT 'customer' AS source, 'cst_marital_status' AS code_column, cst_marital_status AS raw_value,
       CASE upper(trim(cst_marital_status)) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END AS label
FROM crm_cust_info
UNION ALL
SELECT 'customer', 'cst_gndr', cst_gndr,
       CASE upper(trim(cst_gndr)) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END FROM crm_cust_info
UNION ALL
SELECT 'product', 'prd_line', prd_line,
       CASE upper(trim(prd_line)) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales'
         WHEN 'T' THEN 'Touring' ELSE 'n/a' END FROM crm_prd_info"""

NORMALIZED_GENDER = """SELECT cid, bdate,
       CASE WHEN upper(trim(gen)) IN ('F', 'FEMALE') THEN 'Female' WHEN upper(trim(gen)) IN ('M', 'MALE') THEN 'Male'
         ELSE 'n/a' END AS gen
FROM erp_cust_az12"""

NORMALIZED_COUNTRY = f"SELECT cid, {_COUNTRY} AS cntry FROM erp_loc_a101"

SPLIT_PRODUCT_KEY = """SELECT prd_id, prd_key, replace(substr(prd_key, 1, 5), '-', '_') AS cat_id,
       substr(prd_key, 7) AS product_number FROM crm_prd_info"""

FILLED_PRODUCT_COST = "SELECT prd_id, coalesce(prd_cost, 0) AS prd_cost FROM crm_prd_info"

PRODUCT_VALIDITY_INTERVALS = """SELECT prd_id, prd_key, CAST(prd_start_dt AS DATE) AS valid_from,
       CAST(lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST)
            AS DATE) - 1 AS valid_to
FROM crm_prd_info"""

PARSED_SALES_DATES = f"""SELECT sls_ord_num, sls_prd_key, sls_cust_id, {_parsed('sls_order_dt')} AS sls_order_dt,
       {_parsed('sls_ship_dt')} AS sls_ship_dt, {_parsed('sls_due_dt')} AS sls_due_dt,
       sls_sales, sls_quantity, sls_price
FROM crm_sales_details"""

REPAIRED_SALES_AMOUNT = f"""SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
       CAST({_REPAIRED_AMOUNT} AS INTEGER) AS sls_sales, sls_quantity, sls_price
FROM crm_sales_details"""

DERIVED_SALES_PRICE = f"""SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
       sls_sales, sls_quantity, {_DERIVED_PRICE} AS sls_price
FROM crm_sales_details"""

DEMOGRAPHIC_IDS_WITHOUT_PREFIX = """SELECT CASE WHEN upper(substr(cid, 1, 2)) = 'NA' THEN substr(cid, 4) ELSE cid END AS cid,
       bdate, gen FROM erp_cust_az12"""

LOCATION_IDS_WITHOUT_HYPHENS = "SELECT replace(cid, '-', '') AS cid, cntry FROM erp_loc_a101"

BIRTH_DATES_NOT_IN_FUTURE = f"""SELECT cid, CASE WHEN bdate > {_AS_OF_DATE} THEN NULL ELSE bdate END AS bdate, gen
FROM erp_cust_az12"""

DISTINCT_DEMOGRAPHIC_ROWS = "SELECT DISTINCT cid, bdate, gen FROM erp_cust_az12"

# -- silver tables ---------------------------------------------------------------------------

SILVER_CUSTOMERS = _with(SILVER_CUSTOMERS_CTE) + "SELECT * FROM silver_customers"
SILVER_PRODUCTS = _with(SILVER_PRODUCTS_CTE) + "SELECT * FROM silver_products"
SILVER_SALES = _with(SILVER_SALES_CTE) + "SELECT * FROM silver_sales"
SILVER_DEMOGRAPHICS = _with(SILVER_DEMOGRAPHICS_CTE) + "SELECT * FROM silver_demographics"
SILVER_LOCATIONS = _with(SILVER_LOCATIONS_CTE) + "SELECT * FROM silver_locations"
SILVER_CATEGORIES = _with(SILVER_CATEGORIES_CTE) + "SELECT * FROM silver_categories"

# -- gold ------------------------------------------------------------------------------------------

DIM_CUSTOMER = _with(SILVER_CUSTOMERS_CTE, DIM_CUSTOMER_CTE) + "SELECT * FROM dim_customer"
DIM_PRODUCT = _with(SILVER_PRODUCTS_CTE, SILVER_CATEGORIES_CTE, DIM_PRODUCT_CTE) + """SELECT product_key, product_id,
  product_number, product_name, category, sub_category, unit_price, valid_from, valid_to, last_modified_date
FROM dim_product"""
DIM_DATE = _with(SILVER_SALES_CTE, DIM_DATE_CTE) + "SELECT * FROM dim_date"

FACT_SALES = _with(*_STAR) + """SELECT row_number() OVER (ORDER BY date_key ASC NULLS FIRST,
    customer_key ASC NULLS FIRST, product_key ASC NULLS FIRST, quantity ASC NULLS FIRST, unit_price ASC NULLS FIRST,
    total_amount ASC NULLS FIRST) AS sale_key,
  customer_key, product_key, date_key, quantity, unit_price, total_amount, created_date
FROM facts"""

SALES_ROW_KEYS = _with(SILVER_SALES_CTE) + """SELECT row_number() OVER (ORDER BY sls_ord_num ASC NULLS FIRST,
    sls_prd_key ASC NULLS FIRST, sls_cust_id ASC NULLS FIRST, sls_order_dt ASC NULLS FIRST, sls_ship_dt ASC NULLS FIRST,
    sls_due_dt ASC NULLS FIRST, sls_sales ASC NULLS FIRST, sls_quantity ASC NULLS FIRST, sls_price ASC NULLS FIRST) AS row_key,
  * FROM silver_sales"""

SALES_WITH_CUSTOMER_KEY = _with(SILVER_CUSTOMERS_CTE, SILVER_SALES_CTE, DIM_CUSTOMER_CTE) + """SELECT s.sls_ord_num,
  s.sls_prd_key, c.customer_key, s.sls_order_dt, s.sls_ship_dt, s.sls_due_dt, s.sls_sales, s.sls_quantity, s.sls_price
FROM silver_sales s JOIN dim_customer c ON CAST(s.sls_cust_id AS VARCHAR) = c.customer_id"""

SALES_WITH_VERSION_KEY = _with(
    SILVER_PRODUCTS_CTE, SILVER_SALES_CTE, SILVER_CATEGORIES_CTE, DIM_PRODUCT_CTE,
    "numbered_sales AS (SELECT *, row_number() OVER () AS line_id FROM silver_sales)",
    _FIRST_VERSION_CTE, _chosen_version("numbered_sales", "sls_order_dt", "chosen_version"),
) + """SELECT s.sls_ord_num, v.product_key, s.sls_cust_id, s.sls_order_dt, s.sls_ship_dt, s.sls_due_dt, s.sls_sales,
  s.sls_quantity, s.sls_price
FROM numbered_sales s JOIN chosen_version v ON s.line_id = v.line_id"""

CONFORMED_CUSTOMERS = _with(SILVER_CUSTOMERS_CTE) + """SELECT CAST(cst_id AS VARCHAR) AS customer_id,
  cst_firstname AS first_name, cst_lastname AS last_name, cst_marital_status AS marital_status, cst_gndr AS gender,
  cst_create_date AS create_date
FROM silver_customers"""

STAMPED_CATEGORIES = f"SELECT id, cat, subcat, maintenance, {_AS_OF_TS} AS load_ts FROM erp_px_cat_g1v2"

# -- loads -----------------------------------------------------------------------------------------

REFRESHED_BRONZE_SALES = "SELECT * FROM crm_sales_details"

BRONZE_ROW_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in BRONZE)

SILVER_ROW_COUNTS = _with(SILVER_CUSTOMERS_CTE, SILVER_PRODUCTS_CTE, SILVER_SALES_CTE, SILVER_DEMOGRAPHICS_CTE,
                          SILVER_LOCATIONS_CTE, SILVER_CATEGORIES_CTE) + """SELECT 'crm_cust_info' AS table_name, count(*) AS row_count FROM silver_customers
UNION ALL SELECT 'crm_prd_info', count(*) FROM silver_products
UNION ALL SELECT 'crm_sales_details', count(*) FROM silver_sales
UNION ALL SELECT 'erp_cust_az12', count(*) FROM silver_demographics
UNION ALL SELECT 'erp_loc_a101', count(*) FROM silver_locations
UNION ALL SELECT 'erp_px_cat_g1v2', count(*) FROM silver_categories"""

GOLD_ROW_COUNTS = _with(*_STAR, DIM_DATE_CTE) + """SELECT 'dim_customer' AS table_name, count(*) AS row_count FROM dim_customer
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'fact_sales', count(*) FROM facts"""

WAREHOUSE_ROW_COUNTS = _with(*_STAR, SILVER_DEMOGRAPHICS_CTE, SILVER_LOCATIONS_CTE, DIM_DATE_CTE) + (
    "\nUNION ALL\n".join(f"SELECT 'bronze' AS layer, '{name}' AS table_name, count(*) AS row_count FROM {name}"
                         for name in BRONZE)
    + """
UNION ALL SELECT 'silver', 'crm_cust_info', count(*) FROM silver_customers
UNION ALL SELECT 'silver', 'crm_prd_info', count(*) FROM silver_products
UNION ALL SELECT 'silver', 'crm_sales_details', count(*) FROM silver_sales
UNION ALL SELECT 'silver', 'erp_cust_az12', count(*) FROM silver_demographics
UNION ALL SELECT 'silver', 'erp_loc_a101', count(*) FROM silver_locations
UNION ALL SELECT 'silver', 'erp_px_cat_g1v2', count(*) FROM silver_categories
UNION ALL SELECT 'gold', 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'gold', 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'gold', 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'gold', 'fact_sales', count(*) FROM facts""")

_CSV_NUMBER_TYPES = {"sls_cust_id": "BIGINT", "sls_order_dt": "INTEGER", "sls_ship_dt": "INTEGER",
                     "sls_due_dt": "INTEGER", "sls_sales": "INTEGER", "sls_quantity": "INTEGER",
                     "sls_price": "INTEGER"}
_CSV_FIELDS = [f.name for f in BRONZE["crm_sales_details"].fields]


def _csv_number(i: int, t: str) -> str:
    f = f"trim(fields[{i + 1}], ' ')"
    return f"CASE WHEN regexp_matches({f}, '^[+-]?[0-9]+$') THEN TRY_CAST({f} AS {t}) END"


_CSV_SPLIT_CTE = """csv_split AS (
  SELECT file_name, line_no, string_split(regexp_replace(line, '\\r$', ''), ',') AS fields
  FROM crm_sales_csv
  WHERE line_no <> 1 AND trim(regexp_replace(line, '\\r$', ''), ' ') <> '')"""

_CSV_TYPED_CTE = "csv_typed AS (SELECT file_name, line_no, len(fields) AS n_fields, " + ", ".join(
    (f"fields[{i + 1}] AS {name}_raw, " + (_csv_number(i, _CSV_NUMBER_TYPES[name]) if name in _CSV_NUMBER_TYPES
                                          else f"fields[{i + 1}]") + f" AS {name}_value")
    for i, name in enumerate(_CSV_FIELDS)) + " FROM csv_split)"

_CSV_GOOD = " AND ".join(
    f"(trim({n}_raw, ' ') = '' OR {n}_value IS NOT NULL)" for n in _CSV_NUMBER_TYPES)

PARSED_SALES_CSV_ROWS = _with(_CSV_SPLIT_CTE, _CSV_TYPED_CTE) + "SELECT file_name, line_no, " + ", ".join(
    (f"CASE WHEN trim({n}_raw, ' ') = '' THEN NULL ELSE {n}_value END AS {n}" if n in _CSV_NUMBER_TYPES
     else f"nullif({n}_raw, '') AS {n}") for n in _CSV_FIELDS) + f" FROM csv_typed WHERE n_fields = 9 AND {_CSV_GOOD}"

_SALES_WITH_EXPORTS_CTE = f"""sales_with_exports AS (SELECT {", ".join(_CSV_FIELDS)} FROM crm_sales_details
UNION ALL SELECT {", ".join(_CSV_FIELDS)} FROM ({PARSED_SALES_CSV_ROWS}))"""

# Facts of the sales feed and the sales exports together, without their numbers.
FACTS_WITH_EXPORTS = _with(_SALES_WITH_EXPORTS_CTE, *[
    c.replace("FROM crm_sales_details", "FROM sales_with_exports") for c in _STAR]) + """SELECT customer_key, product_key,
  date_key, quantity, unit_price, total_amount, created_date FROM facts"""

_DUCK_TYPES = {"bigint": "BIGINT", "int": "INTEGER", "date": "DATE", "timestamp_ntz": "TIMESTAMP", "string": "VARCHAR"}
_FORMS = {"bigint": "[+-]?[0-9]+", "int": "[+-]?[0-9]+", "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
          "timestamp_ntz": "[0-9]{4}-[0-9]{2}-[0-9]{2}"}


def _export_field(i: int, kind: str) -> tuple[str, str]:
    """Value of the field at position ``i`` of an export line, and the test it must pass."""
    raw = f"fields[{i + 1}]"
    if kind == "string":
        return f"nullif({raw}, '')", f"length({raw}) <= {BRONZE_TEXT_LENGTH}"
    text = f"trim({raw}, ' ')"
    value = f"CASE WHEN regexp_full_match({text}, '{_FORMS[kind]}') THEN TRY_CAST({text} AS {_DUCK_TYPES[kind]}) END"
    return value, f"({text} = '' OR ({value}) IS NOT NULL)"


_EXPORT_LINES_CTE = """export_lines AS (
  SELECT feed, string_split(regexp_replace(line, '\\r$', ''), ',') AS fields FROM feed_exports
  WHERE line_no <> 1 AND trim(regexp_replace(line, '\\r$', ''), ' ') <> '')"""


def _export_feed_cte(name: str) -> str:
    typed = [(f.name, *_export_field(i, f.dataType.simpleString())) for i, f in enumerate(BRONZE[name].fields)]
    return (f"{name} AS (SELECT " + ", ".join(f"{value} AS {column}" for column, value, _ in typed)
            + f" FROM export_lines WHERE feed = '{name}' AND len(fields) = {len(typed)} AND "
            + " AND ".join(test for _, _, test in typed) + ")")


# The rows of every warehouse table loaded from exports of all feeds: the counts above over the
# parsed exports in place of the feeds, and the lines each feed loses.
WAREHOUSE_ROW_COUNTS_FROM_EXPORTS = _with(
    _EXPORT_LINES_CTE, *[_export_feed_cte(name) for name in BRONZE],
    "row_counts AS (" + WAREHOUSE_ROW_COUNTS + ")",
    "line_counts AS (SELECT feed, count(*) AS n FROM export_lines GROUP BY feed)",
) + """SELECT layer, table_name, row_count,
  CASE WHEN layer = 'bronze' THEN coalesce(n, 0) - row_count ELSE 0 END AS rejected_lines
FROM row_counts LEFT JOIN line_counts ON feed = table_name"""

# -- streaming results -------------------------------------------------------------------------

DAILY_REVENUE = _with(SILVER_SALES_CTE) + """SELECT sls_order_dt AS order_date, count(*) AS lines,
  sum(sls_quantity) AS units, sum(sls_sales) AS revenue
FROM silver_sales WHERE sls_order_dt IS NOT NULL GROUP BY sls_order_dt"""

# -- data quality -----------------------------------------------------------------------------

CUSTOMER_ID_VIOLATIONS = """SELECT cst_id, count(*) AS row_count FROM crm_cust_info GROUP BY cst_id
HAVING cst_id IS NULL OR count(*) > 1"""

FOREIGN_KEY_VIOLATIONS = _with(SILVER_CUSTOMERS_CTE, SILVER_PRODUCTS_CTE, SILVER_SALES_CTE,
                               SILVER_CATEGORIES_CTE) + """SELECT 'sales_customer' AS check_name, CAST(sls_cust_id AS VARCHAR) AS child_key, count(*) AS rows
FROM silver_sales s WHERE sls_cust_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.cst_id = s.sls_cust_id)
GROUP BY sls_cust_id
UNION ALL
SELECT 'sales_product', sls_prd_key, count(*) FROM silver_sales s
WHERE sls_prd_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_products p WHERE p.prd_key = s.sls_prd_key)
GROUP BY sls_prd_key
UNION ALL
SELECT 'product_category', cat_id, count(*) FROM silver_products p
WHERE cat_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_categories c WHERE c.id = p.cat_id)
GROUP BY cat_id"""

CUSTOMER_DUPLICATES = """SELECT cst_id, count(*) AS rows,
  count(DISTINCT (cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date)) AS variants,
  CASE WHEN count(DISTINCT (cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date)) = 1
       THEN 'copies' ELSE 'conflict' END AS kind
FROM crm_cust_info WHERE cst_id IS NOT NULL GROUP BY cst_id HAVING count(*) >= 2"""


def _profile_rows() -> str:
    parts = []
    for table, schema in BRONZE.items():
        for f in schema.fields:
            text = f.dataType.simpleString() == "string"
            blank = f"count(*) FILTER (WHERE trim({f.name}, ' ') = '')" if text else "0"
            na = f"count(*) FILTER (WHERE lower(trim({f.name}, ' ')) = 'n/a')" if text else "0"
            parts.append(f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS row_count, "
                         f"count(*) FILTER (WHERE {f.name} IS NULL) AS null_count, {blank} AS blank_count, "
                         f"{na} AS na_count FROM {table}")
    return "\nUNION ALL\n".join(parts)


MISSING_VALUE_COUNTS = _profile_rows()


def _type_rows() -> str:
    parts = []
    for i, name in enumerate(_CSV_FIELDS):
        raw = f"{name}_raw"
        present = f"{raw} IS NOT NULL AND {raw} <> ''"
        type_fail = f"count(*) FILTER (WHERE {present} AND {name}_value IS NULL)" if name in _CSV_NUMBER_TYPES else "0"
        length_fail = "0" if name in _CSV_NUMBER_TYPES else f"count(*) FILTER (WHERE {present} AND length({raw}) > 50)"
        parts.append(f"SELECT 'crm_sales_csv' AS table_name, '{name}' AS column_name, "
                     f"count(*) FILTER (WHERE {present}) AS checked, {type_fail} AS type_failures, "
                     f"{length_fail} AS length_failures FROM csv_typed WHERE n_fields = 9")
    for table in ("crm_cust_info", "crm_prd_info"):
        for f in BRONZE[table].fields:
            if f.dataType.simpleString() != "string":
                continue
            present = f"{f.name} IS NOT NULL AND {f.name} <> ''"
            parts.append(f"SELECT '{table}', '{f.name}', count(*) FILTER (WHERE {present}), 0, "
                         f"count(*) FILTER (WHERE {present} AND length({f.name}) > 50) FROM {table}")
    return _with(_CSV_SPLIT_CTE, _CSV_TYPED_CTE) + "\nUNION ALL\n".join(parts)


TYPE_FAILURE_COUNTS = _type_rows()

_BAD_AMOUNT = "sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> sls_quantity * abs(sls_price)"
_BAD_PRICE = "sls_price IS NULL OR sls_price <= 0"
_OUTER_SPACE = ("(cst_firstname LIKE ' %' OR cst_firstname LIKE '% ' OR cst_lastname LIKE ' %' "
                "OR cst_lastname LIKE '% ')")


def _rule(rule: str, table: str, source: str, predicate: str) -> str:
    return (f"SELECT '{rule}' AS rule, '{table}' AS table_name, count(*) AS checked, "
            f"count(*) FILTER (WHERE coalesce({predicate}, false)) AS failures FROM {source}")


RULE_FAILURE_COUNTS = _with(SILVER_SALES_CTE) + "\nUNION ALL\n".join([
    _rule("name_outer_spaces", "crm_cust_info", "crm_cust_info", _OUTER_SPACE),
    _rule("end_before_start", "crm_prd_info", "crm_prd_info", "prd_end_dt < prd_start_dt"),
    _rule("bad_order_date", "crm_sales_details", "crm_sales_details", f"({_parsed('sls_order_dt')}) IS NULL"),
    _rule("bad_ship_date", "crm_sales_details", "crm_sales_details", f"({_parsed('sls_ship_dt')}) IS NULL"),
    _rule("bad_due_date", "crm_sales_details", "crm_sales_details", f"({_parsed('sls_due_dt')}) IS NULL"),
    _rule("bad_amount", "crm_sales_details", "crm_sales_details", _BAD_AMOUNT),
    _rule("bad_price", "crm_sales_details", "crm_sales_details", _BAD_PRICE),
    _rule("future_birth_date", "erp_cust_az12", "erp_cust_az12", f"bdate > {_AS_OF_DATE}"),
    _rule("repair_disagrees", "crm_sales_details", "silver_sales", "sls_sales <> sls_quantity * sls_price"),
])


def _monitor_value(rule: str, source: str, predicate: str) -> str:
    return f"SELECT '{rule}' AS rule, count(*) FILTER (WHERE coalesce({predicate}, false)) AS value FROM {source}"


_BEFORE = "\nUNION ALL\n".join([
    _monitor_value("name_outer_spaces", "crm_cust_info", _OUTER_SPACE),
    _monitor_value("end_before_start", "crm_prd_info", "prd_end_dt < prd_start_dt"),
    _monitor_value("bad_order_date", "crm_sales_details", f"({_parsed('sls_order_dt')}) IS NULL"),
    _monitor_value("bad_ship_date", "crm_sales_details", f"({_parsed('sls_ship_dt')}) IS NULL"),
    _monitor_value("bad_due_date", "crm_sales_details", f"({_parsed('sls_due_dt')}) IS NULL"),
    _monitor_value("bad_amount", "crm_sales_details", _BAD_AMOUNT),
    _monitor_value("bad_price", "crm_sales_details", _BAD_PRICE),
    _monitor_value("future_birth_date", "erp_cust_az12", f"bdate > {_AS_OF_DATE}"),
    "SELECT 'row_count:crm_cust_info', count(*) FROM crm_cust_info",
    "SELECT 'row_count:crm_prd_info', count(*) FROM crm_prd_info",
    "SELECT 'row_count:crm_sales_details', count(*) FROM crm_sales_details",
    "SELECT 'row_count:erp_cust_az12', count(*) FROM erp_cust_az12",
])
_AFTER = "\nUNION ALL\n".join([
    _monitor_value("name_outer_spaces", "silver_customers", _OUTER_SPACE),
    _monitor_value("end_before_start", "silver_products", "prd_end_dt < prd_start_dt"),
    _monitor_value("bad_order_date", "silver_sales", "sls_order_dt IS NULL"),
    _monitor_value("bad_ship_date", "silver_sales", "sls_ship_dt IS NULL"),
    _monitor_value("bad_due_date", "silver_sales", "sls_due_dt IS NULL"),
    _monitor_value("bad_amount", "silver_sales", _BAD_AMOUNT),
    _monitor_value("bad_price", "silver_sales", _BAD_PRICE),
    _monitor_value("future_birth_date", "silver_demographics", f"bdate > {_AS_OF_DATE}"),
    "SELECT 'row_count:crm_cust_info', count(*) FROM silver_customers",
    "SELECT 'row_count:crm_prd_info', count(*) FROM silver_products",
    "SELECT 'row_count:crm_sales_details', count(*) FROM silver_sales",
    "SELECT 'row_count:erp_cust_az12', count(*) FROM silver_demographics",
])

LAYER_QUALITY_CHANGES = _with(SILVER_CUSTOMERS_CTE, SILVER_PRODUCTS_CTE, SILVER_SALES_CTE, SILVER_DEMOGRAPHICS_CTE,
                              f"before_values AS ({_BEFORE})", f"after_values AS ({_AFTER})") + """SELECT b.rule,
  b.value AS before_value, a.value AS after_value, a.value - b.value AS change
FROM before_values b JOIN after_values a ON a.rule = b.rule"""

DROPPED_SALES_BY_REASON = _with(
    *_STAR[:6],
    "numbered AS (SELECT *, row_number() OVER () AS line_id FROM silver_sales)",
    _FIRST_VERSION_CTE,
    """with_customer AS (SELECT n.*, c.customer_key FROM numbered n
       LEFT JOIN dim_customer c ON CAST(n.sls_cust_id AS VARCHAR) = c.customer_id)""",
    _chosen_version("with_customer", "sls_order_dt", "chosen"),
    """reasons AS (
  SELECT w.sls_sales,
    CASE WHEN w.customer_key IS NULL THEN 'unknown_customer'
         WHEN w.sls_prd_key IS NULL OR NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_number = w.sls_prd_key)
           THEN 'unknown_product'
         WHEN NOT EXISTS (SELECT 1 FROM chosen c WHERE c.line_id = w.line_id) THEN 'no_valid_version' END AS reason
  FROM with_customer w)""",
) + """SELECT reason, count(*) AS lines, coalesce(sum(sls_sales), 0) AS amount
FROM reasons WHERE reason IS NOT NULL GROUP BY reason"""

ORDER_YEARS_OUTSIDE_CALENDAR = _with(SILVER_SALES_CTE) + """SELECT CAST(year(sls_order_dt) AS INTEGER) AS year, count(*) AS lines
FROM silver_sales
WHERE sls_order_dt IS NOT NULL AND (sls_order_dt < DATE '2020-01-01' OR sls_order_dt > DATE '2025-12-31')
GROUP BY 1"""

OVERLAPPING_PRODUCT_VERSIONS = _with(SILVER_PRODUCTS_CTE, SILVER_CATEGORIES_CTE, DIM_PRODUCT_CTE, """live AS (
  SELECT product_key, product_number, valid_from, valid_to FROM dim_product
  WHERE valid_from IS NOT NULL AND (valid_to IS NULL OR valid_to >= valid_from))""", """pairs AS (
  SELECT a.product_number, count(*) AS overlapping_pairs
  FROM live a JOIN live b ON a.product_number = b.product_number AND a.product_key < b.product_key
  WHERE a.valid_from <= coalesce(b.valid_to, DATE '9999-12-31') AND b.valid_from <= coalesce(a.valid_to, DATE '9999-12-31')
  GROUP BY a.product_number)""") + """SELECT d.product_number, count(*) AS versions,
  count(*) FILTER (WHERE d.valid_to IS NULL) AS open_versions, coalesce(max(p.overlapping_pairs), 0) AS overlapping_pairs
FROM dim_product d LEFT JOIN pairs p ON p.product_number = d.product_number
GROUP BY d.product_number
HAVING count(*) FILTER (WHERE d.valid_to IS NULL) <> 1 OR coalesce(max(p.overlapping_pairs), 0) > 0"""

ERP_KEY_MATCH = _with(SILVER_CUSTOMERS_CTE, SILVER_DEMOGRAPHICS_CTE, SILVER_LOCATIONS_CTE) + """SELECT 'demographics' AS source,
  count(*) AS erp_rows,
  count(*) FILTER (WHERE cid IN (SELECT cst_key FROM silver_customers WHERE cst_key IS NOT NULL)) AS matched_rows,
  count(*) - count(*) FILTER (WHERE cid IN (SELECT cst_key FROM silver_customers WHERE cst_key IS NOT NULL)) AS unmatched_rows,
  (SELECT count(*) FROM silver_customers c WHERE c.cst_key IS NULL
     OR NOT EXISTS (SELECT 1 FROM silver_demographics d WHERE d.cid = c.cst_key)) AS customers_without_match
FROM silver_demographics
UNION ALL
SELECT 'locations', count(*),
  count(*) FILTER (WHERE cid IN (SELECT cst_key FROM silver_customers WHERE cst_key IS NOT NULL)),
  count(*) - count(*) FILTER (WHERE cid IN (SELECT cst_key FROM silver_customers WHERE cst_key IS NOT NULL)),
  (SELECT count(*) FROM silver_customers c WHERE c.cst_key IS NULL
     OR NOT EXISTS (SELECT 1 FROM silver_locations l WHERE l.cid = c.cst_key))
FROM silver_locations"""

# -- customers -------------------------------------------------------------------------------

CUSTOMER_PROFILES = _with(SILVER_CUSTOMERS_CTE, *_PROFILE) + "SELECT * FROM customer_profile"

CUSTOMER_VERSION_HISTORY = f"""WITH one_per_day AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cst_id, cst_create_date ORDER BY {_CUSTOMER_ORDER}) AS rn
                 FROM crm_cust_info WHERE cst_id IS NOT NULL AND cst_create_date IS NOT NULL) WHERE rn = 1),
cleansed AS (SELECT {_CLEANSED_CUSTOMER_COLUMNS} FROM one_per_day)
SELECT cst_id, CAST(row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date) AS INTEGER) AS version,
  cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date AS valid_from,
  lead(cst_create_date) OVER (PARTITION BY cst_id ORDER BY cst_create_date) - 1 AS valid_to,
  lead(cst_create_date) OVER (PARTITION BY cst_id ORDER BY cst_create_date) IS NULL AS is_current
FROM cleansed"""

DIM_CUSTOMER_HISTORY = f"""SELECT row_number() OVER (ORDER BY cst_id, version) AS customer_version_key,
  CAST(cst_id AS VARCHAR) AS customer_id, version, cst_firstname AS first_name, cst_lastname AS last_name,
  cst_marital_status AS marital_status, cst_gndr AS gender, valid_from, valid_to, is_current,
  TIMESTAMP '2026-01-01 00:00:00' AS last_modified_date
FROM ({CUSTOMER_VERSION_HISTORY})"""

# -- reports -----------------------------------------------------------------------------------

STAR_REVENUE = _with(*_STAR, DIM_DATE_CTE) + """SELECT d.year, p.category, CAST(sum(f.total_amount) AS DECIMAL(20,2)) AS revenue,
  sum(f.quantity) AS units, count(*) AS lines
FROM facts f JOIN dim_date d ON f.date_key = d.date_key JOIN dim_product p ON f.product_key = p.product_key
GROUP BY d.year, p.category"""

REVENUE_BY_MONTH_COUNTRY = _with(*_STAR, *_PROFILE) + """SELECT CAST(f.date_key // 10000 AS INTEGER) AS year,
  CAST(f.date_key // 100 % 100 AS INTEGER) AS month, coalesce(cp.country, 'n/a') AS country,
  CAST(sum(f.total_amount) AS DECIMAL(20,2)) AS revenue, count(*) AS lines
FROM facts f JOIN dim_customer c ON f.customer_key = c.customer_key
LEFT JOIN customer_profile cp ON CAST(cp.cst_id AS VARCHAR) = c.customer_id
WHERE f.date_key IS NOT NULL GROUP BY 1, 2, 3"""

TOP_PRODUCTS_BY_YEAR = _with(*_STAR, """per_number AS (
  SELECT CAST(f.date_key // 10000 AS INTEGER) AS year, p.product_number,
         CAST(sum(coalesce(f.total_amount, 0)) AS DECIMAL(20,2)) AS revenue, sum(f.quantity) AS units
  FROM facts f JOIN dim_product p ON f.product_key = p.product_key
  WHERE f.date_key IS NOT NULL GROUP BY 1, 2)""") + """SELECT year, rank, product_number, revenue, units FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY revenue DESC, product_number ASC) AS INTEGER) AS rank
  FROM per_number) WHERE rank <= 10"""

TOP_CUSTOMERS_BY_COUNTRY = _with(*_STAR, *_PROFILE, """per_customer AS (
  SELECT coalesce(cp.country, 'n/a') AS country, c.customer_id, CAST(c.customer_id AS BIGINT) AS cst_id,
         CAST(sum(coalesce(f.total_amount, 0)) AS DECIMAL(20,2)) AS revenue, count(*) AS lines
  FROM facts f JOIN dim_customer c ON f.customer_key = c.customer_key
  LEFT JOIN customer_profile cp ON CAST(cp.cst_id AS VARCHAR) = c.customer_id
  GROUP BY 1, 2, 3)""") + """SELECT country, rank, customer_id, revenue, lines FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY revenue DESC, cst_id ASC) AS INTEGER) AS rank
  FROM per_customer) WHERE rank <= 5"""

_CATEGORY_MONTHS = """category_months AS (
  SELECT p.category, CAST(f.date_key // 10000 AS INTEGER) AS year, CAST(f.date_key // 100 % 100 AS INTEGER) AS month,
         CAST(sum(coalesce(f.total_amount, 0)) AS DECIMAL(20,2)) AS revenue
  FROM facts f JOIN dim_product p ON f.product_key = p.product_key
  WHERE f.date_key IS NOT NULL GROUP BY 1, 2, 3)"""

RUNNING_CATEGORY_REVENUE = _with(*_STAR, _CATEGORY_MONTHS) + """SELECT category, year, month, revenue,
  CAST(sum(revenue) OVER (PARTITION BY category, year ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       AS DECIMAL(20,2)) AS ytd_revenue
FROM category_months"""

CATEGORY_REVENUE_ROLLUP = _with(*_STAR, """joined AS (
  SELECT p.category, p.sub_category, f.total_amount FROM facts f JOIN dim_product p ON f.product_key = p.product_key)""") + """SELECT 'sub_category' AS level, category, sub_category,
  CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS revenue, count(*) AS lines FROM joined GROUP BY category, sub_category
UNION ALL
SELECT 'category', category, NULL, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)), count(*) FROM joined GROUP BY category
UNION ALL
SELECT 'total', NULL, NULL, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)), count(*) FROM joined"""

CATEGORY_YEAR_GROWTH = _with(*_STAR, _CATEGORY_MONTHS, """yearly AS (
  SELECT category, year, CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue FROM category_months GROUP BY 1, 2)""") + """SELECT y.category, y.year, y.revenue, p.revenue AS prev_revenue,
  CASE WHEN p.revenue IS NULL OR p.revenue = 0 THEN NULL
       ELSE (CAST(y.revenue AS DOUBLE) - CAST(p.revenue AS DOUBLE)) / CAST(p.revenue AS DOUBLE) END AS growth
FROM yearly y LEFT JOIN yearly p ON p.category = y.category AND p.year = y.year - 1"""

CATEGORY_GROSS_MARGIN = _with(*_STAR, """summed AS (
  SELECT p.category, CAST(f.date_key // 10000 AS INTEGER) AS year,
         CAST(coalesce(sum(f.total_amount), 0) AS DECIMAL(20,2)) AS revenue,
         CAST(coalesce(sum(f.quantity * p.unit_price), 0) AS DECIMAL(20,2)) AS cost
  FROM facts f JOIN dim_product p ON f.product_key = p.product_key
  WHERE f.date_key IS NOT NULL GROUP BY 1, 2)""") + """SELECT category, year, revenue, cost,
  CAST(revenue - cost AS DECIMAL(20,2)) AS margin,
  CASE WHEN revenue = 0 THEN NULL ELSE CAST(revenue - cost AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin_ratio
FROM summed"""

SHIP_LAG_BY_ORDER_MONTH = _with(SILVER_SALES_CTE) + """SELECT CAST(year(sls_order_dt) AS INTEGER) AS year,
  CAST(month(sls_order_dt) AS INTEGER) AS month,
  count(*) FILTER (WHERE sls_ship_dt IS NOT NULL) AS lines,
  avg(sls_ship_dt - sls_order_dt) FILTER (WHERE sls_ship_dt IS NOT NULL) AS avg_lag_days,
  CAST(max(sls_ship_dt - sls_order_dt) FILTER (WHERE sls_ship_dt IS NOT NULL) AS INTEGER) AS max_lag_days,
  count(*) FILTER (WHERE sls_ship_dt IS NOT NULL AND sls_ship_dt < sls_order_dt) AS shipped_before_order,
  count(*) FILTER (WHERE sls_ship_dt IS NULL) AS missing_ship_date
FROM silver_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1, 2
HAVING count(*) FILTER (WHERE sls_ship_dt IS NOT NULL) > 0"""

ORDER_SUMMARIES = _with(SILVER_SALES_CTE) + """SELECT sls_ord_num, count(*) AS lines, sum(sls_quantity) AS units,
  sum(sls_sales) AS amount, count(DISTINCT sls_cust_id) AS customers, count(DISTINCT sls_prd_key) AS products,
  min(sls_order_dt) AS order_date
FROM silver_sales GROUP BY sls_ord_num"""

SALES_PER_VERSION = _with(*_STAR) + """SELECT p.product_key, p.product_number, p.valid_from, p.valid_to,
  count(f.product_key) AS lines, CAST(coalesce(sum(f.total_amount), 0) AS DECIMAL(20,2)) AS revenue
FROM dim_product p LEFT JOIN facts f ON f.product_key = p.product_key
GROUP BY p.product_key, p.product_number, p.valid_from, p.valid_to"""

HEAVY_HITTER_PRODUCTS = _with(SILVER_SALES_CTE, """counts AS (
  SELECT sls_prd_key, count(*) AS approx_lines FROM silver_sales WHERE sls_prd_key IS NOT NULL GROUP BY 1)""") + """SELECT sls_prd_key, approx_lines,
  CAST(approx_lines AS DOUBLE) / (SELECT sum(approx_lines) FROM counts) AS share
FROM counts WHERE approx_lines >= 0.01 * (SELECT sum(approx_lines) FROM counts)"""

COHORT_RETENTION = _with(*_STAR, """activity AS (
  SELECT DISTINCT customer_key, date_trunc('month', CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE)) AS month
  FROM facts WHERE date_key IS NOT NULL)""", """cohorts AS (
  SELECT customer_key, min(month) AS cohort_month FROM activity GROUP BY 1)""", """sizes AS (
  SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1)""") + """SELECT CAST(c.cohort_month AS DATE) AS cohort_month,
  CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
  s.cohort_size, count(*) AS active_customers, CAST(count(*) AS DOUBLE) / s.cohort_size AS retention
FROM activity a JOIN cohorts c ON a.customer_key = c.customer_key JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2, 3"""

_KNOWN_CUSTOMER_LINES = """known_lines AS (
  SELECT * FROM silver_sales WHERE sls_order_dt IS NOT NULL AND sls_cust_id IN (SELECT cst_id FROM silver_customers))"""

RFM_QUINTILES = _with(SILVER_CUSTOMERS_CTE, SILVER_SALES_CTE, _KNOWN_CUSTOMER_LINES, f"""measures AS (
  SELECT sls_cust_id AS cst_id, CAST({_AS_OF_DATE} - max(sls_order_dt) AS INTEGER) AS recency_days,
         count(DISTINCT sls_ord_num) AS frequency, sum(coalesce(sls_sales, 0)) AS monetary
  FROM known_lines GROUP BY 1)""") + """SELECT cst_id, recency_days, frequency, CAST(monetary AS BIGINT) AS monetary,
  CAST(ntile(5) OVER (ORDER BY recency_days DESC, cst_id ASC) AS INTEGER) AS r_score,
  CAST(ntile(5) OVER (ORDER BY frequency ASC, cst_id ASC) AS INTEGER) AS f_score,
  CAST(ntile(5) OVER (ORDER BY monetary ASC, cst_id ASC) AS INTEGER) AS m_score
FROM measures"""

REPEAT_PURCHASE_RATE = _with(SILVER_CUSTOMERS_CTE, SILVER_SALES_CTE, _KNOWN_CUSTOMER_LINES, """per_buyer AS (
  SELECT CAST(year(sls_order_dt) AS INTEGER) AS year, sls_cust_id, count(DISTINCT sls_ord_num) AS orders
  FROM known_lines GROUP BY 1, 2)""") + """SELECT year, count(*) AS buyers, count(*) FILTER (WHERE orders >= 2) AS repeat_buyers,
  CAST(count(*) FILTER (WHERE orders >= 2) AS DOUBLE) / count(*) AS rate
FROM per_buyer GROUP BY year"""

PRODUCT_PAIRS_IN_THREE_ORDERS = _with(SILVER_SALES_CTE, """baskets AS (
  SELECT DISTINCT sls_ord_num, sls_prd_key FROM silver_sales
  WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL)""") + """SELECT a.sls_prd_key AS product_a, b.sls_prd_key AS product_b, count(*) AS orders
FROM baskets a JOIN baskets b ON a.sls_ord_num = b.sls_ord_num AND a.sls_prd_key < b.sls_prd_key
GROUP BY 1, 2 HAVING count(*) >= 3"""

AGE_BAND_REVENUE = _with(*_STAR, *_PROFILE, """aged AS (
  SELECT f.customer_key, f.total_amount,
    CASE WHEN cp.birth_date IS NULL THEN NULL ELSE
      year(od) - year(cp.birth_date) - CASE WHEN month(od) < month(cp.birth_date)
        OR (month(od) = month(cp.birth_date) AND day(od) < day(cp.birth_date)) THEN 1 ELSE 0 END END AS age
  FROM (SELECT *, CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS od FROM facts WHERE date_key IS NOT NULL) f
  JOIN dim_customer c ON f.customer_key = c.customer_key
  LEFT JOIN customer_profile cp ON CAST(cp.cst_id AS VARCHAR) = c.customer_id)""") + """SELECT
  CASE WHEN age IS NULL OR age < 0 THEN 'unknown' WHEN age < 25 THEN 'under 25' WHEN age < 35 THEN '25-34'
       WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64' ELSE '65 and over' END AS age_band,
  CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS revenue, count(*) AS lines,
  count(DISTINCT customer_key) AS customers
FROM aged GROUP BY 1"""

REVENUE_BY_GENDER_AND_MARITAL_STATUS = _with(*_STAR) + """SELECT c.gender, c.marital_status,
  CAST(coalesce(sum(f.total_amount), 0) AS DECIMAL(20,2)) AS revenue, count(*) AS lines,
  count(DISTINCT f.customer_key) AS customers
FROM facts f JOIN dim_customer c ON f.customer_key = c.customer_key GROUP BY 1, 2"""

FAILURES_PER_SALES_LOAD = f"""WITH checks AS (SELECT batch_at, unnest([
    {{'rule': 'bad_order_date', 'failed': ({_parsed("sls_order_dt")}) IS NULL}},
    {{'rule': 'bad_ship_date', 'failed': ({_parsed("sls_ship_dt")}) IS NULL}},
    {{'rule': 'bad_due_date', 'failed': ({_parsed("sls_due_dt")}) IS NULL}},
    {{'rule': 'bad_amount', 'failed': sls_sales IS NULL OR sls_sales <= 0
      OR sls_sales <> CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))}},
    {{'rule': 'bad_price', 'failed': sls_price IS NULL OR sls_price <= 0}}]) AS c FROM crm_sales_arrivals),
  loads AS (SELECT batch_at, c.rule AS rule, count(*) AS checked, count(*) FILTER (WHERE c.failed) AS failures
    FROM checks GROUP BY ALL)
SELECT *, lag(checked) OVER w AS previous_checked, lag(failures) OVER w AS previous_failures
FROM loads WINDOW w AS (PARTITION BY rule ORDER BY batch_at)"""

DAYS_FROM_FIRST_TO_LAST_ORDER = _with(SILVER_SALES_CTE) + """SELECT CAST(unnest(generate_series(min(sls_order_dt),
  max(sls_order_dt), INTERVAL 1 DAY)) AS DATE) AS full_date FROM silver_sales"""

FACTS_OF_GREATEST_KEYS = _with(*_STAR) + """SELECT 'customer' AS lookup, customer_key, product_key, date_key, quantity,
  unit_price, total_amount FROM facts WHERE customer_key = (SELECT max(customer_key) FROM facts)
UNION ALL SELECT 'product', customer_key, product_key, date_key, quantity, unit_price, total_amount
FROM facts WHERE product_key = (SELECT max(product_key) FROM facts)"""


REVENUE_AFTER_EACH_ARRIVAL = f"""WITH added AS (
  SELECT CAST(date_trunc('month', {_parsed("sls_order_dt")}) AS DATE) AS month, batch_at, count(*) AS lines,
    CAST(coalesce(sum({_REPAIRED_AMOUNT}), 0) AS BIGINT) AS revenue_added
  FROM crm_sales_arrivals WHERE {_parsed("sls_order_dt")} IS NOT NULL GROUP BY 1, 2)
SELECT *, CAST(sum(revenue_added) OVER (PARTITION BY month ORDER BY batch_at) AS BIGINT) AS revenue_to_date FROM added"""

# The customer dimension after two deliveries; the first holds the records created before 2025.
_TWO_DELIVERIES = [_newest_customers("first_customers", """cst_id IS NOT NULL
          AND (cst_create_date IS NULL OR cst_create_date < DATE '2025-01-01')"""), SILVER_CUSTOMERS_CTE, f"""dim_customer AS (
  SELECT coalesce(f.first_key, (SELECT count(*) FROM first_customers)
                  + row_number() OVER (PARTITION BY f.first_key IS NULL ORDER BY s.cst_id)) AS customer_key,
    CAST(s.cst_id AS VARCHAR) AS customer_id, s.cst_firstname AS first_name, s.cst_lastname AS last_name,
    s.cst_marital_status AS marital_status, s.cst_gndr AS gender, s.cst_create_date AS create_date,
    CASE WHEN f.first_key IS NOT NULL AND f.cst_firstname IS NOT DISTINCT FROM s.cst_firstname
           AND f.cst_lastname IS NOT DISTINCT FROM s.cst_lastname AND f.cst_marital_status = s.cst_marital_status
           AND f.cst_gndr = s.cst_gndr AND f.cst_create_date IS NOT DISTINCT FROM s.cst_create_date
         THEN TIMESTAMP '2025-01-01 00:00:00' ELSE {_AS_OF_TS} END AS last_modified_date
  FROM silver_customers s
  LEFT JOIN (SELECT *, row_number() OVER (ORDER BY cst_id) AS first_key FROM first_customers) f ON f.cst_id = s.cst_id)"""]

DIM_CUSTOMER_AFTER_SECOND_DELIVERY = _with(*_TWO_DELIVERIES) + "SELECT * FROM dim_customer"

FACTS_OF_SECOND_DELIVERY = _with(*_TWO_DELIVERIES, SILVER_PRODUCTS_CTE, SILVER_SALES_CTE, SILVER_CATEGORIES_CTE, DIM_PRODUCT_CTE,
                                 SALES_WITH_CUSTOMER_CTE, FACT_LINES_CTE) + """SELECT * FROM (
  SELECT row_number() OVER (ORDER BY customer_key > first_customer_count, date_key ASC NULLS FIRST, customer_key,
      product_key, quantity ASC NULLS FIRST, unit_price ASC NULLS FIRST, total_amount ASC NULLS FIRST) AS sale_key,
    customer_key, product_key, date_key, quantity, unit_price, total_amount, created_date
  FROM facts, (SELECT count(*) AS first_customer_count FROM first_customers))
WHERE customer_key > (SELECT count(*) FROM first_customers)"""

RESTORED_ROW_COUNTS = f"SELECT *, CAST(0 AS BIGINT) AS differing_rows FROM ({WAREHOUSE_ROW_COUNTS})"
