"""Bronze, silver and gold table schemas. All columns are nullable and no keys are enforced."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

# Declared maximum length of every string column, in code points.
TEXT_LIMIT = 50

CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
SALES = "crm_sales_details"
DEMOGRAPHICS = "erp_cust_az12"
LOCATIONS = "erp_loc_a101"
CATEGORIES = "erp_px_cat_g1v2"

DIM_CUSTOMERS = "dim_customers"
DIM_PRODUCTS = "dim_products"
FACT_SALES = "fact_sales"

LOAD_TIME = "dwh_create_date"
DELIVERED_AT = "delivered_at"


def table(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def alter_schema(schema: StructType, **columns: DataType) -> StructType:
    """Copy ``schema``, overriding the types of existing ``columns`` and appending new ones."""
    return table(**{field.name: field.dataType for field in schema} | columns)


def text_columns(schema: StructType) -> list[str]:
    """Return the names of the string columns in schema order."""
    return [field.name for field in schema if field.dataType == TEXT]


def delivery_schema(schema: StructType) -> StructType:
    """Build the schema for a table's incremental deliveries by prepending the arrival timestamp."""
    return StructType([StructField(DELIVERED_AT, TIMESTAMP), *schema])


BRONZE = {
    CUSTOMERS: table(
        cst_id=BIGINT,
        cst_key=TEXT,
        cst_firstname=TEXT,
        cst_lastname=TEXT,
        cst_marital_status=TEXT,
        cst_gndr=TEXT,
        cst_create_date=TIMESTAMP,
    ),
    PRODUCTS: table(
        prd_id=BIGINT,
        prd_key=TEXT,
        prd_nm=TEXT,
        prd_cost=INT,
        prd_line=TEXT,
        prd_start_dt=TIMESTAMP,
        prd_end_dt=TIMESTAMP,
    ),
    SALES: table(
        sls_ord_num=TEXT,
        sls_prd_key=TEXT,
        sls_cust_id=BIGINT,
        sls_order_dt=INT,
        sls_ship_dt=INT,
        sls_due_dt=INT,
        sls_sales=INT,
        sls_quantity=INT,
        sls_price=INT,
    ),
    DEMOGRAPHICS: table(cid=TEXT, bdate=DATE, gen=TEXT),
    LOCATIONS: table(cid=TEXT, cntry=TEXT),
    CATEGORIES: table(id=TEXT, cat=TEXT, subcat=TEXT, maintenance=TEXT),
}

SILVER = {
    CUSTOMERS: alter_schema(
        BRONZE[CUSTOMERS], cst_create_date=DATE, dwh_create_date=TIMESTAMP
    ),
    PRODUCTS: table(
        prd_id=BIGINT,
        cat_id=TEXT,
        prd_key=TEXT,
        prd_nm=TEXT,
        prd_cost=INT,
        prd_line=TEXT,
        prd_start_dt=DATE,
        prd_end_dt=DATE,
        dwh_create_date=TIMESTAMP,
    ),
    SALES: alter_schema(
        BRONZE[SALES],
        sls_order_dt=DATE,
        sls_ship_dt=DATE,
        sls_due_dt=DATE,
        sls_sales=BIGINT,
        sls_price=BIGINT,
        dwh_create_date=TIMESTAMP,
    ),
    DEMOGRAPHICS: alter_schema(BRONZE[DEMOGRAPHICS], dwh_create_date=TIMESTAMP),
    LOCATIONS: alter_schema(BRONZE[LOCATIONS], dwh_create_date=TIMESTAMP),
    CATEGORIES: alter_schema(BRONZE[CATEGORIES], dwh_create_date=TIMESTAMP),
}

GOLD = {
    DIM_CUSTOMERS: table(
        customer_key=BIGINT,
        customer_id=BIGINT,
        customer_number=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        country=TEXT,
        marital_status=TEXT,
        gender=TEXT,
        birthdate=DATE,
        create_date=DATE,
    ),
    DIM_PRODUCTS: table(
        product_key=BIGINT,
        product_id=BIGINT,
        product_number=TEXT,
        product_name=TEXT,
        category_id=TEXT,
        category=TEXT,
        subcategory=TEXT,
        maintenance=TEXT,
        cost=INT,
        product_line=TEXT,
        start_date=DATE,
    ),
    FACT_SALES: table(
        order_number=TEXT,
        product_key=BIGINT,
        customer_key=BIGINT,
        order_date=DATE,
        shipping_date=DATE,
        due_date=DATE,
        sales_amount=BIGINT,
        quantity=INT,
        price=BIGINT,
    ),
}

# Sales columns that are processed together, listed in business order.
SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
SALES_MEASURES = ("sls_sales", "sls_quantity", "sls_price")

# Schema of the extract file archive: one row per line of each file.
EXTRACT_ARCHIVE = table(
    source_table=TEXT, file_name=TEXT, line_no=BIGINT, line_text=TEXT
)
