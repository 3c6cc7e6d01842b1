"""Declared schemas of the ride tables.

Tables are always read with these schemas, never inferred: money is
``decimal(12,2)``, multipliers ``decimal(9,6)``, measures ``decimal(12,3)`` and
timestamps carry no zone.  Column order is the order of the tables.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
FACTOR = T.DecimalType(9, 6)
MEASURE = T.DecimalType(12, 3)
TS = T.TimestampNTZType()
STR = T.StringType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


def _many(names: str, dtype: T.DataType) -> list[tuple[str, T.DataType]]:
    return [(n, dtype) for n in names.split()]


SERVICE_AREAS = _struct(*_many("area_code country_code area_name country_name", STR))

RIDE_DETAILS = _struct(
    *_many("rideid passengerid area_code request_service", STR),
    ("created", TS),
    ("boarded", TS),
    ("createddate", T.DateType()),
    *_many("modeofpayment cardflag", STR),
    *_many("outstandingbalance surcharge intercitysurcharge", MONEY),
    *_many("surgemultiplier discriminationmultiplier", FACTOR),
    *_many("addresssourcespickup addresssourcesdestination destinationareacode requesteddestinationareacode", STR),
)

PRICE_CHECKS = _struct(
    *_many("uniqueid rideid servicefilter area_code", STR),
    ("actualdatetime", TS),
    *_many("value vat surcharge basefare minimumfare", MONEY),
    *_many("surgemultiplier discriminationmultiplier randomisation_basesurge randomisation_finalsurge", FACTOR),
    ("randomisation_israndomised", STR),
    *_many("distance duration", MEASURE),
    *_many("pickuplat pickuplong destlat destlong", T.DoubleType()),
)

RIDE_UPFRONT = _struct(
    *_many("rideid upfrontscenario dropoffatdestination appliedfixedtimethresholdapplied", STR),
    *_many(
        "originalestimatefare appliedestimatefare recalculatedfare taximeterfare chargingfare "
        "finalridefare additionaltimevalue",
        MONEY,
    ),
    *_many(
        "actualtime appliedestimatetime additionaltimecomp maxwithinminutesvariance originalestimatetime "
        "chargingtime appliedfixedtimethresholdvalue "
        "timethreshholdsalowvalue timethreshholdsahighvalue timethreshholdsblowvalue timethreshholdsbhighvalue "
        "timethreshholdsalowpercentage timethreshholdsahighpercentage timethreshholdsblowpercentage "
        "timethreshholdsbhighpercentage "
        "originalestimatedistance appliedestimatedistance taximeterdistance chargingdistance scaleddistance "
        "actualspeed estimatedspeed maxspeed fixedspeedcap",
        MEASURE,
    ),
    ("factorforadditionaltime", FACTOR),
    *_many("taximeterformula taximetercase taximeterstate chargingdistancesource chargingtimesource", STR),
)

# The 32-column receipt export, in file order.
RIDE_RECEIPTS = _struct(
    ("rideid", STR),
    ("created", TS),
    *_many(
        "ridevalue vatonridevalue surcharge vatonsurcharge intercitysurcharge vatonintercitysurcharge "
        "cancellationfine vatoncancellationfine ridehailingsurcharge vatonridehailingsurcharge "
        "subtotal discount vatondiscount valueaddedtax totalamountwithtax cashtobecollected "
        "unroundedridefinalvalue driverearnings passengerwallet valuecharged",
        MONEY,
    ),
    ("typeride", STR),
    ("datecharged", TS),
    *_many("chargebytaximeter invoicenumber", STR),
    *_many("receipttime paymenttime", TS),
    *_many("distance duration", T.LongType()),
    *_many("waitingcharges vatonwaitingcharges", MONEY),
)

RIDE_EVENTS = _struct(
    *_many("id event_name", STR),
    ("triggered_at", TS),
    *_many("location_lat location_lng", T.DoubleType()),
)

RIDE_PAYMENTS = _struct(
    ("paymentid", T.LongType()),
    ("rideid", STR),
    *_many("held_amount wallet_credit", MONEY),
    ("voided", T.BooleanType()),
    ("paid_at", TS),
)

PAYMENT_TRANSACTIONS = _struct(
    ("transactionid", T.LongType()),
    ("rideid", STR),
    ("createdat", TS),
    ("transactiontype", STR),
    ("chargenumber", T.LongType()),
    *_many("retryreason status", STR),
    ("amount", MONEY),
)

# Table name -> declared schema.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "ride_details": RIDE_DETAILS,
    "ride_upfront": RIDE_UPFRONT,
    "ride_receipts": RIDE_RECEIPTS,
    "price_checks": PRICE_CHECKS,
    "service_areas": SERVICE_AREAS,
    "ride_events": RIDE_EVENTS,
    "ride_payments": RIDE_PAYMENTS,
    "payment_transactions": PAYMENT_TRANSACTIONS,
}

# The tables that the inventory reports on, in this order.
INVENTORY = tuple(name for name in TABLE_SCHEMAS if name != "payment_transactions")
