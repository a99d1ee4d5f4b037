"""Schemas of the lender's source tables, using the lending system's table and column names."""

from __future__ import annotations

SCHEMAS = {
    "contratos": """
        id BIGINT, idclientes BIGINT, idproductos INT, estado INT, fechabanco DATE,
        importe DECIMAL(12, 2), comisionapertura DECIMAL(12, 2), numcuotas INT,
        fechafin DATE, fechafinreal DATE, id_tipo_contrato INT, tipo_interes DECIMAL(5, 2),
        idp2p BIGINT, formapago INT,
        comision_amortizacion DECIMAL(5, 2), porcentaje_servicios DECIMAL(5, 2),
        coche_tasacion DECIMAL(12, 2), coche_cambio_trafico DATE, coche_matricula STRING
    """,
    "cuotas": """
        id BIGINT, idcontratos BIGINT, numdelacuota INT, estado STRING,
        fecha DATE, fechapago DATE, fechapagoefectiva DATE,
        importecuota DECIMAL(12, 2), importepago DECIMAL(12, 2),
        cuotainteres DECIMAL(12, 2), cuota_intereses_iva DECIMAL(12, 2), cuotacapital DECIMAL(12, 2),
        capitalpendiente DECIMAL(12, 2), capitalpendiente_sga DECIMAL(12, 2),
        cuotaservicios DECIMAL(12, 2), cuotaserviciosiva DECIMAL(12, 2),
        cuotaseguro DECIMAL(12, 2), cuotasegurocapital DECIMAL(12, 2),
        gastoapertura DECIMAL(12, 2), cuota_gastoapertura_iva DECIMAL(12, 2),
        pago_pendiente DECIMAL(12, 2), pagocancelacion DECIMAL(12, 2)
    """,
    "contratos_acuerdos": """
        id BIGINT, idcontratos BIGINT, estado INT, fechaalta DATE,
        importe DECIMAL(12, 2), numcuotas INT, fechafin DATE
    """,
    "cuotas_acuerdos": """
        id BIGINT, idcontratos BIGINT, numdelacuota INT, estado STRING,
        fecha DATE, fechapago DATE, fechapagoefectiva DATE,
        importecuota DECIMAL(12, 2), importepago DECIMAL(12, 2),
        cuotainteres DECIMAL(12, 2), cuotacapital DECIMAL(12, 2), capitalpendiente DECIMAL(12, 2),
        pago_pendiente DECIMAL(12, 2), pagocancelacion DECIMAL(12, 2)
    """,
    "coches_vendidos": """
        id BIGINT, idclientes BIGINT, idcontratos BIGINT, fechaalta DATE, fechapagoefectivo DATE,
        importe DECIMAL(12, 2), capitalpendiente DECIMAL(12, 2), devolucion_exceso_venta DECIMAL(12, 2)
    """,
    "coches_vendidos_costes": """
        idcoches_vendidos BIGINT, idtipo INT, tipo STRING, categoria STRING, importe DECIMAL(12, 2)
    """,
    "clientes": """
        id BIGINT, def_fechanacimiento DATE, sueldo_neto DECIMAL(12, 2),
        def_nifcif STRING, def_provincia STRING
    """,
    "logs_contratos": """
        id BIGINT, id_contrato BIGINT, fecha DATE, fecha_completa TIMESTAMP_NTZ,
        capitalpendiente DECIMAL(12, 2), nuevo_estadov2 STRING, estado_anteriorv2 STRING
    """,
    "contratosestados": "codigo_estado STRING, statusen STRING",
    "logs_p2p": "id_contrato BIGINT, fecha_entrada TIMESTAMP_NTZ, p2p_nuevo BIGINT",
    "def_p2p": "id BIGINT, nombrepq STRING",
    "crm_listados": "archivo STRING, periodo STRING, numero BIGINT, entra STRING, observaciones STRING",
}

# Logical-to-physical name mapping for the tables available in the Mexican book.
MEXICAN_TABLES = {
    "contratos": "contratos_mx",
    "cuotas": "cuotas_mx",
    "logs_contratos": "logs_contratos_mx",
    "contratosestados": "contratosestados",
}
