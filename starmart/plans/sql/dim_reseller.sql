SELECT ResellerKey AS RevendedorKey, ResellerName AS NomeRevendedor, TipoNegocio, NumberEmployees AS QtdFuncionarios,
    ProductLine AS LinhaProduto, Cidade, Estado, Pais, PostalCode AS CEP
FROM resellers
