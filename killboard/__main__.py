from killboard.cli import main

main()
